"""Partner feed queries: parsed lines and tagger text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.sources import partner
from tidings.tables import read_table


def run_read_partner_lines(spark: SparkSession, root: str) -> DataFrame:
    return partner.read_partner_lines(read_table(spark, root, "partner_articles"))


def run_partner_text(spark: SparkSession, root: str) -> DataFrame:
    return partner.partner_text(partner.read_partner_lines(read_table(spark, root, "partner_articles")))

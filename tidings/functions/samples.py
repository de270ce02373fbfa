"""Column expressions for archived training-sample lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_SPACE = " \t\r\n"


def sample_fields(line: Column) -> Column:
    """The line stripped of surrounding space, tab, CR and LF, split on tab."""
    return F.split(F.btrim(line, F.lit(SAMPLE_SPACE)), "\t")


def sample_features(fields: Column) -> Column:
    """Fields 3.. as array<struct<name, value>>: split at the last ':', value a double or null."""
    rest = F.slice(fields, 3, F.greatest(F.size(fields) - 2, F.lit(0)))
    named = F.filter(rest, lambda f: (f != "") & f.contains(":"))

    def split_last(f: Column) -> Column:
        value_text = F.substring_index(f, ":", -1)
        name = F.substring(f, 1, F.length(f) - F.length(value_text) - 1)
        return F.struct(name.alias("name"), value_text.try_cast("double").alias("value"))

    return F.transform(named, split_last)

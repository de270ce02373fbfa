"""Column expressions for text: tokens, base64 payloads, hosts and trimming.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, combining marks and decimal
# digits, so Hindi vowel signs stay inside their words.
TOKEN_RUN = r"[\p{L}\p{M}\p{Nd}]+"
# Splits a token into its Han and non-Han stretches.
HAN_OR_OTHER = r"\p{IsHan}+|\P{IsHan}+"
# Base64 alphabet with at most two final padding characters.
BASE64_SHAPE = r"^[A-Za-z0-9+/]*={0,2}\z"
# ASCII white space as Python's str.strip() removes it.
ASCII_SPACE = " \t\r\n\x0b\x0c"


def strip_ascii(col: Column) -> Column:
    """Remove surrounding spaces, tabs, CR, LF, VT and FF (Spark's trim only removes spaces)."""
    return F.btrim(col, F.lit(ASCII_SPACE))


def _han_pieces(stretch: Column) -> Column:
    n = F.char_length(stretch)
    bigrams = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(stretch, i, 2))
    return F.when(stretch.rlike(r"^\p{IsHan}") & (n > 1), bigrams).otherwise(F.array(stretch))


def tokens(text: Column) -> Column:
    """Tokens of a text, in order, repeats kept.

    Runs of letters, marks and digits are lower-cased; inside a run each
    stretch of Han characters becomes its overlapping two-character pieces
    (a lone Han character stays itself).
    """
    runs = F.regexp_extract_all(text, F.lit(TOKEN_RUN), 0)
    return F.flatten(
        F.transform(
            runs,
            lambda run: F.flatten(
                F.transform(
                    F.regexp_extract_all(F.lower(run), F.lit(HAN_OR_OTHER), 0),
                    _han_pieces,
                )
            ),
        )
    )


def article_text(title: Column, paragraphs: Column) -> Column:
    """Title then paragraphs, separated by newlines so no token spans two of them."""
    return F.concat_ws("\n", F.coalesce(title, F.lit("")), F.concat_ws("\n", F.coalesce(paragraphs, F.array())))


def payload_reason(payload: Column) -> Column:
    """Null for a payload that decodes, else 'empty_input' or 'decode_failed'."""
    return (
        F.when(payload.isNull() | (payload == ""), F.lit("empty_input"))
        .when(decode_payload(payload).isNull(), F.lit("decode_failed"))
    )


def decode_payload(payload: Column) -> Column:
    """The UTF-8 text of a strict base64 payload, null when it is not valid."""
    shaped = (F.length(payload) > 0) & (F.length(payload) % 4 == 0) & payload.rlike(BASE64_SHAPE)
    return F.when(shaped, F.try_validate_utf8(F.unbase64(payload).cast("string")))


def payload_md5(payload: Column) -> Column:
    """Lower-case hex MD5 of the payload's UTF-8 bytes."""
    return F.md5(payload)


def url_host(url: Column) -> Column:
    """Text between '://' and the next '/', without any ':port', lower-cased."""
    authority = F.regexp_extract(url, r"^[^:/]*://([^/]*)", 1)
    return F.lower(F.regexp_replace(authority, r":[^:]*$", ""))


def url_authority(url: Column) -> Column:
    """The third '/'-separated field of a URL, exactly as written (case and port kept)."""
    return F.split_part(url, F.lit("/"), F.lit(3))


def url_with_lower_host(url: Column) -> Column:
    """The URL with only its host part lower-cased; scheme, port and path unchanged."""
    scheme = F.regexp_extract(url, r"^([^:/]*://)", 1)
    rest = F.substring(url, F.length(scheme) + 1, 1 << 30)
    host = F.regexp_extract(rest, r"^([^/:]*)", 1)
    tail = F.substring(rest, F.length(host) + 1, 1 << 30)
    return F.concat(scheme, F.lower(host), tail)


def schemeless_lower_host(url: Column) -> Column:
    """The URL without its scheme and '://', host lower-cased, port and path kept."""
    low = url_with_lower_host(url)
    return F.regexp_replace(low, r"^[^:/]*://", "")

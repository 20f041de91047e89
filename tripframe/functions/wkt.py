"""WKT text for trip paths, as built-in column expressions.

Trips are stored as ``LINESTRING (lon lat, lon lat, ...)`` text.  Rendering uses
plain decimals (no exponent, no trailing zeros, no trailing point) so that
decoding gives back the exact doubles; decoding accepts any keyword case, any
spacing and numbers in plain or exponent form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.functions.binding import bind

VERTEX_TYPE = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])
PATH_TYPE = T.ArrayType(VERTEX_TYPE)

# A WKT number: optional sign, digits with an optional point (or a leading
# point), optional exponent.
NUMBER_REGEX = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# One "x y" coordinate pair inside a coordinate list.
PAIR_REGEX = rf"^\s*{NUMBER_REGEX}\s+{NUMBER_REGEX}\s*$"


def plain_decimal(x: Column) -> Column:
    """Shortest plain-decimal text of a double: -122, 37.001, 0.0001.

    The double goes through its shortest decimal form into a decimal wide
    enough to keep every digit (30 places below 1e8, 10 above), then trailing
    zeros are cut, so parsing the text gives back the same double.
    """
    # Each branch becomes text on its own: a common decimal type would cap the scale.
    text = F.coalesce(x.try_cast("decimal(38,30)").cast("string"), x.try_cast("decimal(38,10)").cast("string"))
    stripped = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.when(stripped == "-0", F.lit("0")).otherwise(stripped)


def linestring_wkt(path: Column) -> Column:
    """Render a path of ``struct<lon, lat>`` as ``LINESTRING (lon lat, ...)``."""
    vertices = F.transform(path, lambda p: F.concat(plain_decimal(p["lon"]), F.lit(" "), plain_decimal(p["lat"])))
    return F.concat(F.lit("LINESTRING ("), F.array_join(vertices, ", "), F.lit(")"))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _keyword(text: Column) -> Column:
    return F.upper(F.regexp_extract(text, r"^\s*([A-Za-z]+)", 1))


def _body(text: Column) -> Column:
    """Everything after the keyword, without outer white space."""
    head = F.regexp_extract(text, r"^\s*[A-Za-z]+", 0)
    return _strip(F.substring(text, F.length(head) + 1, F.greatest(F.length(text) - F.length(head), F.lit(0))))


def _pairs(inner: Column) -> Column:
    """Split a coordinate list into vertex structs, or null if any pair is malformed."""
    parts = F.split(inner, ",")
    ok = F.forall(parts, lambda p: p.rlike(PAIR_REGEX))
    vertices = F.transform(parts, lambda p: bind(F.split(_strip(p), r"\s+"), lambda t: F.struct(
        F.get(t, 0).cast("double").alias("lon"), F.get(t, 1).cast("double").alias("lat"))))
    return F.when(ok, vertices)


def parse_path(text: Column) -> Column:
    """Decode LINESTRING or POINT text into ``array<struct<lon, lat>>``.

    EMPTY gives an empty array; null, truncated or other text gives null.
    """
    kw = _keyword(text)
    body = _body(text)
    is_empty = F.upper(body) == "EMPTY"
    wrapped = body.startswith("(") & body.endswith(")") & (F.length(body) >= 2)
    inner = F.substring(body, 2, F.greatest(F.length(body) - 2, F.lit(0)))
    no_parens = ~inner.contains("(") & ~inner.contains(")")
    empty = F.array().cast(PATH_TYPE)

    def choose(pairs: Column) -> Column:
        line = F.when(is_empty, empty).otherwise(pairs)
        point = F.when(is_empty, empty).otherwise(F.when(F.size(pairs) == 1, pairs))
        return (F.when(text.isNull(), F.lit(None).cast(PATH_TYPE))
                .when(kw == "LINESTRING", line)
                .when(kw == "POINT", point)
                .otherwise(F.lit(None).cast(PATH_TYPE)))
    return bind(F.when(wrapped & no_parens, _pairs(inner)), choose)


def path_keyword(text: Column) -> Column:
    """Upper-cased geometry keyword of a WKT text (empty when there is none)."""
    return _keyword(text)

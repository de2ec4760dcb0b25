"""Parsing CSV members that were landed as a table of text lines.

Release archives are unpacked into a lines table ``(archive, member, line_no, line)``,
so every line can be parsed in parallel instead of one archive member per task.
Line 1 of a member is its header. The header of each member is joined back to its
data lines (one small row per member, broadcast after a size check), fields are
split on commas outside double quotes, and each declared column is picked by its
name in the member's header, so members whose columns are reordered, missing or
extra still map correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.operators.broadcast import broadcast_if_small

# A comma and the field after it. Commas between double quotes belong to the field; a quote
# that is never closed reaches to the end of the line.
_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'

LINES_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

MEMBER_KEYS = ("archive", "member")


def is_csv_member(member: str = "member") -> Column:
    """Members named ``*.csv`` in any letter case."""
    return F.lower(F.col(member)).endswith(".csv")


def without_cr(c) -> Column:
    """The line with one trailing carriage return removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def split_fields(text: Column) -> Column:
    """CSV fields of one line: commas inside double quotes do not split, outer quotes
    are removed and a doubled quote inside them is one quote. An empty field is NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(f), F.lit(""))

    return F.transform(raw, unquote)


def with_fields(data: DataFrame) -> DataFrame:
    """Add ``fields`` (see :func:`split_fields`), computed once per line.

    The one-row generator keeps the optimizer from copying the parse into every
    filter and column that uses it.
    """
    return data.select(*data.columns, F.inline(F.array(F.struct(split_fields(F.col("text")).alias("fields")))))


def csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of CSV members with the trailing carriage return removed (``text``)."""
    return lines.where(is_csv_member()).withColumn("text", without_cr(F.col("line")))


def member_headers(lines: DataFrame) -> DataFrame:
    """One row per CSV member: its header text and column names."""
    heads = csv_lines(lines).where(F.col("line_no") == 1)
    return heads.select(*MEMBER_KEYS, F.col("text").alias("header"), split_fields(F.col("text")).alias("names"))


def release_columns(headers: DataFrame) -> DataFrame:
    """Per archive, the column names of its members' headers in the order of their first position: ``archive``, ``columns``."""
    named = headers.select("archive", F.posexplode("names").alias("pos", "name")).where(F.col("name").isNotNull())
    first = named.groupBy("archive", "name").agg(F.min("pos").alias("pos"))
    return first.groupBy("archive").agg(F.sort_array(F.collect_list(F.struct("pos", "name")))["name"].alias("columns"))


def header_positions(headers: DataFrame, schema: T.StructType) -> DataFrame:
    """Add, per declared column, its 1-based position in the member's header (0 if absent).

    A column that is stored under another name than the header's has that one as ``header`` in its metadata.
    """
    position = lambda f: F.array_position("names", f.metadata.get("header", f.name)).cast("int")
    return headers.withColumns({f"_pos_{i}": position(f) for i, f in enumerate(schema.fields)})


# Bytes a member's header row may take when broadcast.
HEADER_BYTES = 4096


def data_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines of CSV members with their ``fields``, their member's header and the ``reason`` why a line is malformed.

    The headers, one small row per member, are broadcast when their count allows.
    """
    data = csv_lines(lines).where(F.col("line_no") > 1).join(broadcast_if_small(headers, HEADER_BYTES), list(MEMBER_KEYS))
    return with_fields(data).withColumn("reason", malformed_reason())


def malformed_reason() -> Column:
    """Why a data line cannot be read, or NULL when it is well formed."""
    return (
        F.when(F.trim("text") == "", F.lit("blank_line"))
        .when(F.col("text") == F.col("header"), F.lit("repeated_header"))
        .when(F.size("fields") != F.size("names"), F.lit("field_count"))
    )


def typed_value(field: Column, dtype: T.DataType, strict: bool, where: Column | None = None) -> Column:
    """A text field as ``dtype``: unparsable values are NULL, or stop the job when strict."""
    if isinstance(dtype, T.StringType):
        return field
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        pattern = r"^\s*[+-]?[0-9]+\s*$"
    else:
        pattern = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    parsed = field.try_cast(dtype)
    if pattern is not None:
        parsed = F.when(field.rlike(pattern), parsed)
    if strict:
        message = F.concat(F.lit(f"value does not fit {dtype.simpleString()}: '"), field, F.lit("'"), where if where is not None else F.lit(""))
        return F.when(field.isNull(), F.lit(None).cast(dtype)).when(parsed.isNotNull(), parsed).otherwise(F.raise_error(message).cast(dtype))
    return parsed


def parsed_lines(lines: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Every data line of every CSV member, parsed once into the declared ``schema``.

    One row per line: ``archive``, ``member``, ``line_no``, the declared columns (by
    header name; missing columns NULL, unknown ones ignored), and for blank lines,
    repeated headers and lines whose field count differs from the header's also ``line``
    and ``reason``. Unparsable values are NULL, or stop the job naming archive, member
    and line when ``strict``.
    """
    data = data_fields(lines, header_positions(member_headers(lines), schema))
    good = F.col("reason").isNull()
    where = F.concat(F.lit(" in "), F.col("archive"), F.lit("/"), F.col("member"), F.lit(" line "), F.col("line_no").cast("string"))
    cols = []
    for i, f in enumerate(schema.fields):
        pos = F.col(f"_pos_{i}")
        field = F.when(good & (pos > 0), F.try_element_at("fields", F.greatest(pos, F.lit(1))))
        cols.append(typed_value(field, f.dataType, strict, where).alias(f.name))
    return data.select(*MEMBER_KEYS, "line_no", F.when(~good, F.col("line")).alias("line"), "reason", *cols)


def well_formed(parsed: DataFrame) -> DataFrame:
    """The rows of :func:`parsed_lines` that hold values."""
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def malformed(parsed: DataFrame) -> DataFrame:
    """The lines of :func:`parsed_lines` that could not be read, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*MEMBER_KEYS, "line_no", "line", "reason")


def parse_members(lines: DataFrame, schema: T.StructType, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Well-formed rows and malformed lines of :func:`parsed_lines`."""
    parsed = parsed_lines(lines, schema, strict)
    return well_formed(parsed), malformed(parsed)


def member_line_counts(lines: DataFrame) -> DataFrame:
    """Lines per CSV member (header included)."""
    return csv_lines(lines).groupBy(*MEMBER_KEYS).agg(F.count(F.lit(1)).alias("lines_read"))


# ------------------------------------------------------------------ type inference

def infer_member_types(lines: DataFrame) -> DataFrame:
    """Type of every column of every CSV member, inferred from its values.

    One row per (archive, member, column): ``column_name``, ``position``,
    ``inferred_type`` (int, bigint, double, boolean, date or string; string when no
    value is present), ``values`` (non-NULL) and ``nulls``. Well-formed data lines
    only. The work is one aggregation over (member, position), combined on the map
    side, so large members spread over all tasks.
    """
    data = data_fields(lines, member_headers(lines)).where(F.col("reason").isNull())
    cells = data.select(*MEMBER_KEYS, "names", F.posexplode("fields").alias("pos", "value"))
    v = F.col("value")
    present = v.isNotNull()
    is_int = v.rlike(r"^[+-]?[0-9]+$")
    fits_int = is_int & v.try_cast("int").isNotNull()
    fits_long = is_int & v.try_cast("bigint").isNotNull()
    fits_double = v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    fits_bool = F.lower(v).isin("true", "false")
    fits_date = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    agg = cells.groupBy(*MEMBER_KEYS, "pos").agg(
        F.first("names").alias("names"),
        F.count_if(present).alias("values"),
        F.count_if(~present).alias("nulls"),
        F.count_if(present & ~fits_int).alias("not_int"),
        F.count_if(present & ~fits_long).alias("not_long"),
        F.count_if(present & ~fits_double).alias("not_double"),
        F.count_if(present & ~fits_bool).alias("not_bool"),
        F.count_if(present & ~fits_date).alias("not_date"),
    )
    inferred = (
        F.when(F.col("values") == 0, F.lit("string"))
        .when(F.col("not_int") == 0, F.lit("int"))
        .when(F.col("not_long") == 0, F.lit("bigint"))
        .when(F.col("not_double") == 0, F.lit("double"))
        .when(F.col("not_bool") == 0, F.lit("boolean"))
        .when(F.col("not_date") == 0, F.lit("date"))
        .otherwise(F.lit("string"))
    )
    return agg.select(
        *MEMBER_KEYS,
        F.element_at("names", F.col("pos") + 1).alias("column_name"),
        (F.col("pos") + 1).cast("int").alias("position"),
        inferred.alias("inferred_type"),
        F.col("values").cast("long").alias("values"),
        F.col("nulls").cast("long").alias("nulls"),
    )


def merged_types(member_types: DataFrame) -> DataFrame:
    """One type per column name that holds the values of all members: ``column_name``, ``type``.

    Numbers widen to the widest number; other conflicts become string. Members without
    any value in a column have no say in its type. ``member_types`` is the result of
    :func:`infer_member_types`. Ordered by first position.
    """
    seen = F.collect_set(F.when(F.col("values") > 0, F.col("inferred_type")))
    by_name = member_types.groupBy("column_name").agg(seen.alias("seen"), F.min("position").alias("position"))
    among = lambda *types: F.size(F.array_except("seen", F.array(*map(F.lit, types)))) == 0
    merged = (
        F.when(F.size("seen") == 0, F.lit("string"))
        .when(F.size("seen") == 1, F.get("seen", F.lit(0)))
        .when(among("int", "bigint"), F.lit("bigint"))
        .when(among("int", "bigint", "double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return by_name.orderBy("position", "column_name").select("column_name", merged.alias("type"))

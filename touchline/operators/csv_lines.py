"""Raw CSV export lines turned into typed player rows.

Input: one row per physical line (file_name, line_number, line). Each file
starts with a header naming its columns by export names ('ID',
'Preferred Foot', 'GKDiving', ...); files differ in column order, may carry an
unnamed leading index column, may drop columns, start with a byte-order mark
or end lines with a carriage return.

Everything here is built from Spark SQL string functions. The header of each
file is found with an aggregate (one row per file) and joined back to its
lines on file_name; columns are then bound by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ranking import materialized
from touchline.schema import PLAYER_COLUMNS

# One CSV field: a double-quoted field (a doubled quote inside is one quote),
# or an unquoted field that does not start with a quote, or nothing.
FIELD = r'"(?:[^"]|"")*+"[^,]*+|[^,"][^,]*+|'
# A whole line made of comma-separated fields; a quote that never closes
# makes the line fail this pattern.
LINE_GRAMMAR = rf"^(?:{FIELD})(?:,(?:{FIELD}))*$"
# Each match consumes its leading comma (one is prepended to the text), so
# an empty first field cannot make the scan skip the next separator.
FIELD_ITEM = rf",({FIELD})"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

BOM = "﻿"


def normalized_text(line: Column) -> Column:
    """The line without a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), "\r\\z", "")


def split_fields(text: Column) -> Column:
    """Array of field values: quotes removed, doubled quotes undone, empty
    fields null. Only meaningful for text that matches ``LINE_GRAMMAR``."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_ITEM), 1)

    def unquote(t: Column) -> Column:
        inner = F.regexp_extract(t, r'^"((?:[^"]|"")*+)"', 1)
        tail = F.regexp_extract(t, r'^"(?:[^"]|"")*+"(.*)$', 1)
        value = F.when(t.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)).otherwise(t)
        return F.nullif(value, F.lit(""))

    return F.transform(raw, unquote)


def snake_case(name: Column) -> Column:
    """Export column name to player table name: 'Preferred Foot' ->
    'preferred_foot', 'GKDiving' -> 'gk_diving', 'ID' -> 'player_id'."""
    s = F.regexp_replace(name, "([a-z0-9])([A-Z])", "$1_$2")
    s = F.regexp_replace(s, "([A-Z]+)([A-Z][a-z])", "$1_$2")
    s = F.lower(F.regexp_replace(F.trim(s), " +", "_"))
    return F.when(s == F.lit("id"), F.lit("player_id")).otherwise(s)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: the raw first line (line_number 1, a filter the
    Parquet scan applies), its normalized text, its field names, the integer
    type each field must hold (null for text fields), and for every player
    column the 1-based field index that holds it (0 when the file lacks it)."""
    first = lines.where(F.col("line_number") == F.lit(1))
    text = normalized_text(F.col("line"))
    names = F.transform(split_fields(text), lambda n: F.coalesce(n, F.lit("")))
    out = first.select(
        "file_name",
        F.col("line_number").alias("header_line_number"),
        F.col("line").alias("header_raw"),
        text.alias("header_text"),
        names.alias("header_names"),
    ).withColumns(
        {"header_fields": F.size("header_names"), "_snake": F.transform(F.col("header_names"), snake_case)}
    )
    keep = [f"`{c}`" for c in out.columns if c != "_snake"]
    type_map = ", ".join(f"'{c}', '{t}'" for c, t in PLAYER_COLUMNS if t in ("int", "bigint"))
    return out.selectExpr(
        *keep,
        f"transform(_snake, n -> element_at(map({type_map}), n)) AS header_int_types",
        *[f"cast(array_position(_snake, '{c}') as int) as _i_{c}" for c, _ in PLAYER_COLUMNS],
    )


# Header rows that are sent to every executor; more of them are joined by a shuffle.
SMALL_HEADER_TABLE = 10_000


def stored_headers(lines: DataFrame) -> DataFrame:
    """``file_headers``, computed once and counted, so that a small table of them joins
    the lines without moving any text."""
    headers = materialized(file_headers(lines))
    return F.broadcast(headers) if headers.limit(SMALL_HEADER_TABLE + 1).count() <= SMALL_HEADER_TABLE else headers


def _is_integer(v: Column, sql_type: str) -> Column:
    return v.rlike(INTEGER_TEXT) & v.try_cast(sql_type).isNotNull()


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every line after the header with its kind: 'blank', 'header' (a repeat
    of the header), 'valid' or 'bad'; bad lines carry a reason,
    'field_count' or 'bad_integer'. Valid and bad lines carry their typed
    field values in columns named as the player table."""
    headers = stored_headers(lines) if headers is None else headers
    text = normalized_text(F.col("line"))
    joined = lines.join(headers, "file_name").where(F.col("line_number") != F.col("header_line_number"))
    # The split runs once per line inside a generator: Spark cannot push the
    # later validity filter below it and re-run the split for each test.
    parsed = F.inline(
        F.array(
            F.struct(
                text.alias("_text"),
                text.rlike(LINE_GRAMMAR).alias("_well_formed"),
                split_fields(text).alias("_fields"),
            )
        )
    )
    with_fields = joined.select("*", parsed)
    # The per-column projections are written as SQL expressions: one
    # selectExpr call instead of hundreds of Column calls from Python. The
    # checks walk the field array once (zip_with against the header's
    # integer types), so the split is not repeated per column when Spark
    # pushes the validity filter below this projection.
    checked = with_fields.selectExpr(
        "*",
        "_well_formed AND size(_fields) = header_fields AS _count_ok",
        f"""forall(zip_with(_fields, header_int_types, (v, t) -> t IS NULL OR v IS NULL
            OR (v RLIKE '{INTEGER_TEXT}' AND CASE t WHEN 'int' THEN try_cast(v AS int) IS NOT NULL
                ELSE try_cast(v AS bigint) IS NOT NULL END)), ok -> ok) AS _ints_ok""",
        "_i_player_id > 0 AND try_element_at(_fields, _i_player_id) IS NOT NULL AS _id_ok",
    ).selectExpr(
        "*",
        "CASE WHEN _text = '' THEN 'blank' WHEN _text = header_text THEN 'header' "
        "WHEN _count_ok AND _id_ok AND _ints_ok THEN 'valid' ELSE 'bad' END AS kind",
    )
    typed = [
        f"CASE WHEN _i_{c} > 0 THEN {_typed_field(c, t)} END AS {c}" for c, t in PLAYER_COLUMNS
    ]
    return checked.selectExpr(
        "file_name",
        "line_number",
        "line",
        "header_fields",
        "_fields AS fields",
        "_well_formed AS well_formed",
        "kind",
        "CASE WHEN kind = 'bad' THEN CASE WHEN _count_ok THEN 'bad_integer' ELSE 'field_count' END END AS reason",
        *typed,
    )


def _typed_field(name: str, sql_type: str) -> str:
    value = f"try_element_at(_fields, _i_{name})"
    return f"try_cast({value} AS {sql_type})" if sql_type in ("int", "bigint") else value


def typed_players(classified: DataFrame) -> DataFrame:
    """The valid lines as typed player rows, in player table column order."""
    return classified.where(F.col("kind") == F.lit("valid")).select(*[c for c, _ in PLAYER_COLUMNS])


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """The bad lines as stored, with the reason they were set aside."""
    return classified.where(F.col("kind") == F.lit("bad")).select("file_name", "line_number", "line", "reason")


def named_cells(lines: DataFrame, headers: DataFrame | None = None, classified: DataFrame | None = None) -> DataFrame:
    """One row per non-null field of every whole line, whatever its content:
    file_name, line_number, column_name and value as text.

    Every column that a file's header names is kept under its lower-cased name;
    an empty name becomes '_c' and the field's position from 0. A header whose
    names become equal raises ``ValueError`` at once, before anything is written.
    """
    headers = stored_headers(lines) if headers is None else headers
    classified = classify_lines(lines, headers) if classified is None else classified
    names = F.transform(
        "header_names", lambda n, i: F.when(n == "", F.concat(F.lit("_c"), i.cast("string"))).otherwise(F.lower(n))
    )
    headers = headers.select("file_name", names.alias("_names"))
    clash = headers.where(F.size(F.array_distinct("_names")) < F.size("_names")).select("file_name").first()
    if clash:
        raise ValueError(f"column names of one header are equal in {clash.file_name}")
    whole = classified.where(
        F.col("kind").isin("valid", "bad") & F.col("well_formed") & (F.size("fields") == F.col("header_fields"))
    )
    cells = whole.join(headers, "file_name").select("file_name", "line_number", "_names", F.posexplode("fields").alias("_pos", "value"))
    return cells.where(F.col("value").isNotNull()).select(
        "file_name", "line_number", F.get("_names", F.col("_pos")).alias("column_name"), "value"
    )


def incomplete_lines(classified: DataFrame) -> DataFrame:
    """Lines that ``named_cells`` can't read: an open quote or another field count."""
    broken = ~F.col("well_formed") | (F.size("fields") != F.col("header_fields"))
    return quarantined_lines(classified.where(broken))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: byte-order mark, carriage returns, header width and the
    count of valid, bad, blank and repeated-header lines."""
    headers = file_headers(lines).select(
        "file_name",
        F.col("header_raw").startswith(BOM).alias("has_bom"),
        F.col("header_raw").endswith("\r").alias("crlf"),
        F.col("header_fields").cast("int").alias("header_fields"),
    )
    counts = classify_lines(lines).groupBy("file_name").agg(
        *[
            F.count(F.when(F.col("kind") == F.lit(k), 1)).alias(name)
            for k, name in [("valid", "valid_lines"), ("bad", "bad_lines"), ("blank", "blank_lines"), ("header", "header_repeats")]
        ]
    )
    zero = F.lit(0).cast("bigint")
    return headers.join(counts, "file_name", "left").select(
        "file_name",
        "has_bom",
        "crlf",
        "header_fields",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["valid_lines", "bad_lines", "blank_lines", "header_repeats"]],
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per file and header field: position, name ('_c<i>' for an empty name)
    and the narrowest type its values support over the well-formed data lines
    of the header's width: int, bigint, double or string."""
    headers = file_headers(lines)
    columns = headers.select(
        "file_name", F.posexplode("header_names").alias("_pos", "_name")
    ).select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("column_position"),
        F.when(F.col("_name") == F.lit(""), F.concat(F.lit("_c"), F.col("_pos").cast("string")))
        .otherwise(F.col("_name"))
        .alias("column_name"),
    )
    data = classify_lines(lines).where(
        F.col("kind").isin("valid", "bad") & F.col("well_formed") & (F.size("fields") == F.col("header_fields"))
    )
    cells = data.select("file_name", F.posexplode("fields").alias("_pos", "v")).where(F.col("v").isNotNull())
    v = F.col("v")
    stats = cells.groupBy("file_name", (F.col("_pos") + 1).cast("int").alias("column_position")).agg(
        F.bool_and(_is_integer(v, "int")).alias("_int"),
        F.bool_and(_is_integer(v, "bigint")).alias("_bigint"),
        F.bool_and(v.rlike(DECIMAL_TEXT)).alias("_double"),
    )
    inferred = (
        F.when(F.col("_int"), F.lit("int"))
        .when(F.col("_bigint"), F.lit("bigint"))
        .when(F.col("_double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return columns.join(stats, ["file_name", "column_position"], "left").select(
        "file_name", "column_position", "column_name", inferred.alias("inferred_type")
    )

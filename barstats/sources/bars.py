"""Sources of bars: typed bar tables, raw export lines and export text files.

Every reader declares its schema; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barstats.schemas import BAR_LINES, CONTRACT_PAIRS, FORECAST_REQUESTS, RAW_BARS, TICK_SIZES

# Field layouts of an export line: a decimal number written with a point, an integer, and
# the yyyyMMdd HHmmss timestamp. Fields may be padded with spaces or tabs; numbers may be empty.
_PAD = "[ \t]*"
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
INTEGER = r"[+-]?[0-9]+"
TIMESTAMP = "[0-9]{8} [0-9]{6}"
LINE_PATTERN = (
    "^" + _PAD + TIMESTAMP + _PAD
    + "".join(";" + _PAD + "(" + DECIMAL + ")?" + _PAD for _ in range(4))
    + ";" + _PAD + "(" + INTEGER + ")?" + _PAD + "$"
)
# White space and the byte-order mark trimmed from the ends of a line.
EDGES = "^[ \t\r\n\ufeff]+|[ \t\r\n]+$"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_bar_history(spark: SparkSession, path: str) -> DataFrame:
    """Typed bars: contract, line_no, ts_local and OHLCV."""
    return spark.read.schema(RAW_BARS).parquet(path)


def read_bar_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw export lines already landed as a table of (file_name, line_no, line)."""
    return spark.read.schema(BAR_LINES).parquet(path)


def read_forecast_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FORECAST_REQUESTS).parquet(path)


def read_contract_pairs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CONTRACT_PAIRS).parquet(path)


def read_tick_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Smallest price steps as entered by hand: entry_id, contract, tick_size."""
    return spark.read.schema(TICK_SIZES).parquet(path)


def read_export_files(spark: SparkSession, paths) -> DataFrame:
    """Export text files as (file_name, line_no, line), numbering lines from 1.

    Files are read split by split like any text source, so one very large file is spread
    over many tasks. A line belongs to the split where it starts; within a split lines keep
    their order (``monotonically_increasing_id`` grows with the read position inside a
    task), so a line's number is its rank in its split plus the lines of the file's earlier
    splits, taken from a small table with one row per split. Only ``\n`` ends a line; a
    carriage return stays on the line, where parsing trims it. A missing path raises.
    ``_metadata.file_name`` is percent-encoded, so it is decoded with any literal ``+``
    protected first, since names hold spaces and dots.
    """
    df = spark.read.text(paths, lineSep="\n")
    name = F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))
    rows = df.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    split = Window.partitionBy("path", "block")
    ranked = rows.withColumn("first_pos", F.min("pos").over(split))
    blocks = ranked.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    out = ranked.join(offsets, ["path", "block"])
    return out.select(
        "file_name", (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def contract_of_file(file_name: F.Column) -> F.Column:
    """The contract is the file name less a final ``.txt``."""
    return F.regexp_replace(file_name, r"\.txt$", "")


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Typed bars from raw export lines, with ``corrupt`` marking lines that do not parse.

    A line drops a leading byte-order mark and surrounding white space; a line then empty
    has no row. Otherwise it must have exactly six ``;``-separated fields: a calendar-valid
    ``yyyyMMdd HHmmss`` time, four decimal prices written with a point and an integer
    volume that fits a bigint; fields are trimmed and an empty numeric field is null. Anything else, a header
    included, is corrupt and gets null values. Values are not range-checked here.

    The shape is checked by one regular expression over the whole line, and the values are
    then cut out with ``split`` and ``try_cast``, so each line costs two regex passes.
    """
    text = F.regexp_replace(F.col("line"), EDGES, "")
    d = lines.select(contract_of_file(F.col("file_name")).alias("contract"), "line_no", text.alias("text")).where(
        F.col("text") != ""
    )
    d = d.select("contract", "line_no", F.col("text").rlike(LINE_PATTERN).alias("shape_ok"),
                 F.split("text", ";").alias("f"))
    field = [F.trim(F.get(F.col("f"), i), F.lit(" \t")) for i in range(6)]
    t = field[0]
    ts = F.try_make_timestamp_ntz(
        *[F.substring(t, pos, n).try_cast("int") for pos, n in ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))]
    )
    # Spark takes second 60 for the next minute; no clock shows it.
    timed = F.col("shape_ok") & (F.substring(t, 14, 2) < "60")
    d = d.select("contract", "line_no", "shape_ok", F.when(timed, ts).alias("ts"), *[
        F.nullif(field[i], F.lit("")).alias(f"v{i}") for i in range(1, 6)
    ])
    ok = F.col("shape_ok") & F.col("ts").isNotNull() & (F.col("v5").isNull() | F.col("v5").try_cast("bigint").isNotNull())
    return d.select(
        "contract", "line_no",
        F.when(ok, F.col("ts")).alias("ts_local"),
        *[F.when(ok, F.col(f"v{i}").try_cast("double")).alias(n)
          for i, n in zip(range(1, 5), ["open", "high", "low", "close"])],
        F.when(ok, F.col("v5").try_cast("bigint")).alias("volume"),
        (~ok).alias("corrupt"),
    )


def line_counts(parsed: DataFrame) -> DataFrame:
    """Lines and corrupt lines per contract (file); empty lines don't count."""
    return parsed.groupBy("contract").agg(F.count("*").alias("n_lines"), F.count_if("corrupt").alias("n_corrupt"))


def corrupt_lines(parsed: DataFrame) -> DataFrame:
    """Count of corrupt lines per contract (file), only where there is at least one."""
    return line_counts(parsed).where(F.col("n_corrupt") > 0).select("contract", "n_corrupt")


def union_contracts(frames: dict) -> DataFrame:
    """Gather separately loaded bar tables under their contract names into one table.

    ``frames`` maps a contract name to a DataFrame of bars without a ``contract`` column
    (or with one, which the name replaces).
    """
    out = None
    for name, df in frames.items():
        named = df.drop("contract").withColumn("contract", F.lit(name))
        named = named.select("contract", *[c for c in named.columns if c != "contract"])
        out = named if out is None else out.unionByName(named)
    if out is None:
        raise ValueError("no contracts to gather")
    return out

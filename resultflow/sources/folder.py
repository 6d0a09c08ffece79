"""Read a folder of result files held as text lines.

A folder is given as two tables: a listing (one row per file) and the files'
text lines (file_id, line_no, line).  A file's content is its distinct
(line_no, line) in line order.  Every file has its own header, so cells are
addressed by (file, header position) and nothing assumes a shared layout.

Reading goes from cheap to dear, and stops where a question is answered.  First
the header line of each file is found.  Then every line is counted and its Time
cell checked, which decides what is rejected.  Only pruning needs the third
step: cells of accepted time-series files are aggregated per (file, position),
with map-side partial aggregation, into the counts and hash sums that typing,
constant detection and duplicate detection need.  Last, the wanted cells are
emitted.
No step gathers a whole file into one task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resultflow import DEFAULT_START
from resultflow.functions.cells import COUNTS, HASHES, SUMS, position_sums, read_cells, read_values
from resultflow.functions.hashing import PIECES
from resultflow.functions.names import pruning_group, series_name_parts
from resultflow.functions.text import cell, field_at, has_more_fields, is_blank, split_fields
from resultflow.functions.values import is_decimal_literal, seconds_to_timestamp
from resultflow.operators.joins import join_file_frame
from resultflow.sources.listing import DEFAULT_FOLDER, file_manifest, result_files

PLAN_COLUMNS = ["Model", "Indicator", "Value", "Unit", "Alias"]
PLAN_FORBIDDEN = ["Component", "Zone"]
TIME_COLUMN = "Time"
BLOCK_BITS = 10  # lines of a file whose numbers differ in the last 10 bits only are handled together
TASK_BYTES = 8 * 1024 * 1024  # text per task; some seconds of work, as each cell is parsed and gives a row


def _named_fields(fields: Column, kind_is_plan: Column) -> Column:
    """Header fields that carry a name, as array<struct<pos, name>>, repeats suffixed '.1', '.2'.

    A suffix is left out where it would give a name that the header has already.
    Empty names are dropped, and so are names starting with 'Unnamed' (in any
    case for plan files).
    """
    indexed = F.transform(fields, lambda f, i: F.struct((i + 1).alias("pos"), f.alias("name")))

    def keep(x: Column) -> Column:
        name = x["name"]
        unnamed = F.when(kind_is_plan, F.lower(name).startswith("unnamed")).otherwise(name.startswith("Unnamed"))
        return (name != "") & ~unnamed

    named = F.filter(indexed, keep)

    def mangle(x: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(named, 1, i), lambda y: y["name"] == x["name"]))
        numbered = F.transform(F.sequence(F.lit(1), earlier + F.size(named)), lambda k: F.concat(x["name"], F.lit("."), k.cast("string")))
        free = F.filter(numbered, lambda y: ~F.exists(named, lambda z: z["name"] == y))
        name = F.when(earlier > 0, F.get(free, earlier - 1)).otherwise(x["name"])
        return F.struct(x["pos"].alias("pos"), name.alias("name"))

    # Telling repeats apart compares each field with all others, which few headers need.
    names = F.transform(named, lambda x: x["name"])
    return F.when(F.size(F.array_distinct(names)) == F.size(names), named).otherwise(F.transform(named, mangle))


def _first_pos(named: Column, name: str) -> Column:
    return F.get(F.filter(named, lambda x: x["name"] == name), 0)["pos"]


def _line_or_fields() -> list[Column]:
    """A line's text, or its fields as JSON where it holds a quote, for the functions that read many lines at once.

    A list column would cost Spark more time on the way to Python than all else.
    """
    quoted = F.col("line").contains('"')
    return [F.when(~quoted, F.col("line")).alias("line"), F.when(quoted, F.to_json(split_fields(F.col("line")))).alias("fields")]


class ResultFolder:
    """A result folder as DataFrames: manifest, headers, rejects, series and cells.

    ``listing``: file_id, path, size_bytes, modified_at.  ``lines``: file_id,
    line_no, line.  ``files`` optionally restricts the files read (a frame with
    file_id), for instance to files that are not skipped, and ``kind`` to
    'timeseries' or 'plan' files, so that lines of the other kind are never split.  Derived per-file and
    per-series frames are checkpointed when first needed.
    """

    def __init__(self, listing: DataFrame, lines: DataFrame, start: str = DEFAULT_START,
                 folder: str = DEFAULT_FOLDER, files: DataFrame | None = None, kind: str | None = None):
        self.spark = listing.sparkSession
        self.listing = listing
        self.raw_lines = lines.select("file_id", "line_no", "line")
        self.start = start
        self.folder = folder
        self.only = files
        self.kind = kind

    # ------------------------------------------------------------------ listing
    @cached_property
    def manifest(self) -> DataFrame:
        return file_manifest(self.listing, self.folder)

    @cached_property
    def candidates(self) -> DataFrame:
        """Time-series and plan files to read (file_id, kind, duration, scenario, name, modified_at)."""
        files = result_files(self.manifest)
        if self.kind is not None:
            files = files.where(F.col("kind") == self.kind)
        if self.only is not None:
            files = files.join(self.only.select("file_id").distinct(), "file_id", "left_semi")
        return files.select("file_id", "kind", "name", "duration", "scenario", "modified_at").checkpoint(eager=True)

    def restricted(self, files: DataFrame) -> "ResultFolder":
        """The same folder with only the given files (``file_id``); what is known of them isn't worked out again."""
        other = ResultFolder(self.listing, self.raw_lines, self.start, self.folder, files, self.kind)
        other.candidates = self._materialize(self.candidates.join(files, "file_id", "left_semi"))
        other.file_info = self._materialize(self.file_info.join(files, "file_id", "left_semi"))
        for profile in {"series_profile", "positional_profile"} & set(vars(self)):
            setattr(other, profile, self._materialize(getattr(self, profile).join(files, "file_id", "left_semi")))
        return other

    def distinct_lines(self, files: DataFrame) -> DataFrame:
        """Distinct (file_id, kind, line_no, line) of the given files.

        ``kind`` follows from ``file_id``, so keeping it in the key leaves the
        aggregation without a string buffer and lets it run hash-based.  Neighbouring
        lines of a file end up in the same task, however the table is ordered, so what is
        summed up or written per file or series afterwards comes from few tasks.
        """
        small = files.select("file_id", "kind")
        joined = join_file_frame(self.raw_lines, small)
        blocks = joined.select("file_id", "kind", F.shiftright("line_no", BLOCK_BITS).alias("block"), "line_no", "line")
        return blocks.repartition(self._tasks(small), "file_id", "block").distinct().drop("block")

    def _tasks(self, files: DataFrame) -> int:
        """Number of tasks for the text of some files, by their listed sizes.

        Cells cost much time for their size in bytes, so partitions merged by size alone would be too few and uneven.
        """
        size = join_file_frame(self.listing.select("file_id", "size_bytes"), files, how="left_semi").agg(F.sum("size_bytes")).first()[0]
        return max(self.spark.sparkContext.defaultParallelism, -(-int(size or 0) // TASK_BYTES))

    # ------------------------------------------------------------------ headers and lines
    @cached_property
    def header_lines(self) -> DataFrame:
        """The header text of every candidate file with a non-blank line (file_id, header_line_no, header_line).

        The header is the first non-blank line; where one line number holds
        several texts, the smallest text.  Finding the line numbers first keeps
        all other text out of the aggregation.
        """
        lines = join_file_frame(self.raw_lines, self.candidates.select("file_id")).where(~is_blank(F.col("line")))
        firsts = self._materialize(lines.groupBy("file_id").agg(F.min("line_no").alias("header_line_no")))
        return self._materialize(
            join_file_frame(lines, firsts).where(F.col("line_no") == F.col("header_line_no"))
            .groupBy("file_id", "header_line_no").agg(F.min("line").alias("header_line"))
        )

    def line_counts(self, headers: DataFrame) -> DataFrame:
        """Per file: number of data lines, last line number, and numbers of lines longer than the header and of bad Time cells.

        Copies of a line are told apart from other lines by a hash, so only
        numbers are shuffled, no text.
        """
        files = self._materialize(headers.where(F.col("header_line").isNotNull())
                                  .select("file_id", "header_line_no", "time_pos", "n_header"))
        lines = join_file_frame(self.raw_lines, files).where(
            (F.col("line_no") > F.col("header_line_no")) & ~is_blank(F.col("line"))
        )
        time = field_at(F.col("line"), F.col("time_pos"))
        measured = lines.select(
            "file_id", "line_no", F.xxhash64("line").alias("text"),
            has_more_fields(F.col("line"), F.col("n_header")).cast("int").alias("long_row"),
            F.when(time.isNotNull() & ~is_decimal_literal(time), 1).otherwise(0).alias("bad_time"),
        ).distinct()
        return measured.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("data_lines"), F.max("line_no").alias("last_line_no"),
            F.sum("long_row").alias("long_rows"), F.sum("bad_time").alias("bad_times"),
        )

    def _materialize(self, df: DataFrame) -> DataFrame:
        """Checkpoint a small derived frame so later steps reuse it and its lineage is cut."""
        return df.checkpoint(eager=True)

    # ------------------------------------------------------------------ files
    @cached_property
    def file_info(self) -> DataFrame:
        """One row per candidate file: header, named fields, data-line count and reject reason."""
        info = self.candidates.join(self.header_lines, "file_id", "left")
        is_plan = F.col("kind") == "plan"
        is_ts = F.col("kind") == "timeseries"
        fields = F.when(F.col("header_line").isNotNull(), split_fields(F.col("header_line")))
        info = info.withColumn("header_fields", fields)
        info = info.withColumn("n_header", F.coalesce(F.size("header_fields"), F.lit(0)))
        info = info.withColumn("named", F.when(F.col("header_line").isNotNull(),
                                              _named_fields(F.col("header_fields"), is_plan)))
        info = info.withColumn("time_pos", F.when(is_ts, _first_pos(F.col("named"), TIME_COLUMN)))
        info = info.withColumn(
            "series", F.when(is_ts, F.filter(F.col("named"), lambda x: x["name"] != TIME_COLUMN))
        )
        for col in PLAN_COLUMNS:
            info = info.withColumn(col.lower() + "_pos", F.when(is_plan, _first_pos(F.col("named"), col)))
        info = info.withColumn(
            "extras", F.when(is_plan, F.filter(F.col("named"), lambda x: ~x["name"].isin(PLAN_COLUMNS)))
        )
        info = info.join(self.line_counts(info), "file_id", "left").withColumn(
            "data_lines", F.coalesce("data_lines", F.lit(0)))
        reason = (
            F.when(F.col("header_line").isNull(), F.lit("empty"))
            .when(is_ts & F.col("time_pos").isNull(), F.lit("no_time"))
            .when(is_plan & F.col("model_pos").isNull(), F.lit("no_model"))
            .when(is_plan & F.exists(F.col("named"), lambda x: x["name"].isin(PLAN_FORBIDDEN)), F.lit("zone_column"))
            .when(F.col("long_rows") > 0, F.lit("long_row"))
            .when(is_ts & (F.col("bad_times") > 0), F.lit("bad_time"))
        )
        info = info.withColumn("reason", reason).drop("long_rows", "bad_times")
        return info.checkpoint(eager=True)

    @cached_property
    def rejects(self) -> DataFrame:
        """Files that contribute no rows, with the first reason that applies."""
        return self.file_info.where(F.col("reason").isNotNull()).select("file_id", "kind", "reason")

    def accepted(self, kind: str) -> DataFrame:
        return self.file_info.where((F.col("kind") == kind) & F.col("reason").isNull())

    def slot_sizes(self, kind: str) -> DataFrame:
        """Per accepted file of ``kind``, an upper bound of its row slots (file_id, size).

        A time-series row's slot is (line_no - 1) * header width + (pos - 1), a
        plan row's slot line_no - 1, so these bounds come from the profile
        without reading the rows again.
        """
        files = self.accepted(kind)
        last = F.coalesce(F.col("last_line_no"), F.col("header_line_no")).cast("bigint")
        size = last * F.col("n_header") if kind == "timeseries" else last
        return files.select("file_id", size.alias("size"))

    # ------------------------------------------------------------------ series
    @cached_property
    def series_catalog(self) -> DataFrame:
        """One row per named non-Time header field of every accepted time-series file."""
        return self.catalog_of(self.accepted("timeseries"))

    @cached_property
    def headed_timeseries(self) -> DataFrame:
        """Time-series files that have a header line, accepted or not."""
        return self.file_info.where((F.col("kind") == "timeseries") & F.col("header_line").isNotNull())

    def catalog_of(self, files: DataFrame) -> DataFrame:
        """Series rows (file_id, pos, name, name parts, grp, group_size, n_series) of the given files."""
        cat = files.select(
            "file_id", "data_lines", F.explode("series").alias("s"),
        ).select("file_id", "data_lines", F.col("s.pos").alias("pos"), F.col("s.name").alias("name"))
        component, zone, parameter = series_name_parts(F.col("name"))
        cat = (
            cat.withColumn("component", component)
            .withColumn("zone", zone)
            .withColumn("parameter", parameter)
            .withColumn("grp", pruning_group(F.col("name")))
        )
        w_grp = Window.partitionBy("file_id", "grp")
        w_file = Window.partitionBy("file_id")
        return (
            cat.withColumn("group_size", F.count(F.lit(1)).over(w_grp))
            .withColumn("n_series", F.count(F.lit(1)).over(w_file))
        )

    def position_sums(self, positional: bool) -> DataFrame:
        """Sums per (file_id, pos) over the cells of accepted time-series files, and their number ``n``.

        The distinct lines are shuffled once, which brings a file's neighbouring lines together: each
        task sums up many lines of few series, as arrays, before it hands anything on.
        """
        files = self.accepted("timeseries").select("file_id", "kind", "header_line_no")
        place = [F.xxhash64("line_no", "line").alias("line_key")] * positional
        sums = self.data_lines(files).select("file_id", *place, *_line_or_fields()).mapInArrow(position_sums, SUMS)
        return sums.groupBy("file_id", "pos").agg(*[F.sum(name).alias(name) for name in ["n", *COUNTS, *HASHES]])

    @cached_property
    def series_profile(self) -> DataFrame:
        """Per series: type, missing and text counts, constant flags and duplicates by values in any order."""
        return self._profile(positional=False)

    @cached_property
    def positional_profile(self) -> DataFrame:
        """The same with duplicates line by line."""
        return self._profile(positional=True)

    def _profile(self, positional: bool) -> DataFrame:
        joined = self.series_catalog.join(self.position_sums(positional), ["file_id", "pos"], "left")
        out = joined.withColumns({name: F.coalesce(F.col(name), F.lit(0)) for name in ["n", *COUNTS, *HASHES]})
        out = out.withColumn("missing", F.col("missing") + F.col("data_lines") - F.col("n"))
        value_type = (
            F.when(F.col("text") > 0, F.lit("text"))
            .when((F.col("missing") == 0) & (F.col("ints") == F.col("data_lines")), F.lit("int"))
            .otherwise(F.lit("float"))
        )
        out = out.withColumn("value_type", value_type)
        numeric_full = (F.col("value_type") != "text") & (F.col("data_lines") > 0) & (F.col("missing") == 0)
        out = out.withColumn("is_zero", numeric_full & (F.col("zeros") == F.col("data_lines")))
        out = out.withColumn("is_one", numeric_full & (F.col("ones") == F.col("data_lines")))
        is_text = F.col("value_type") == "text"
        is_int = F.col("value_type") == "int"

        # Text series compare their text, integer series exact numbers, others doubles.
        sums = lambda name: [F.col(f"h_{name}_{k}") for k in range(PIECES)]
        out = out.withColumn("signature", F.array(
            *[F.when(is_text, text).otherwise(number) for text, number in zip(sums("txt"), sums("num"))],
            *[F.when(is_int, exact).otherwise(0) for exact in sums("int")]))
        eligible = (
            (F.col("group_size") > 1) & (F.col("n_series") >= 2) & (F.col("data_lines") >= 1)
            & ~F.col("is_zero") & ~F.col("is_one")
        )
        out = out.withColumn("eligible", eligible)
        first = F.min(F.when(F.col("eligible"), F.col("pos"))).over(
            Window.partitionBy("file_id", "grp", "value_type", "missing", "signature"))
        out = out.withColumn("duplicate_of", F.when(F.col("eligible") & (first < F.col("pos")), first))
        keep_cols = [
            "file_id", "pos", "name", "component", "zone", "parameter", "grp", "group_size", "n_series",
            "data_lines", "missing", "text", "value_type", "is_zero", "is_one", "eligible",
            "signature", "duplicate_of",
        ]
        return out.select(*keep_cols).checkpoint(eager=True)

    # ------------------------------------------------------------------ cells
    def data_lines(self, files: DataFrame) -> DataFrame:
        """Data lines of the given file frame (one row per file with header columns), joined to it.

        Columns added: fields, n_fields, time_raw, time.
        """
        ids = files.select("file_id", "kind")
        lines = self.distinct_lines(ids)
        joined = join_file_frame(lines.drop("kind"), files)
        data = joined.where((F.col("line_no") > F.col("header_line_no")) & ~is_blank(F.col("line")))
        data = data.withColumn("fields", split_fields(F.col("line")))
        data = data.withColumn("n_fields", F.size("fields"))
        if "time_pos" in files.columns:
            data = data.withColumn("time_raw", field_at(F.col("line"), F.col("time_pos")))
            data = data.withColumn("time", seconds_to_timestamp(F.col("time_raw"), self.start))
        return data

    def file_plan(self, series: DataFrame, files: DataFrame | None = None) -> DataFrame:
        """Time-series files (accepted ones by default) with the series to emit, as an array per file.

        ``series`` has file_id, pos, name, component, zone, parameter.
        """
        wanted = series.groupBy("file_id").agg(
            F.array_sort(F.collect_list(F.struct("pos", "name", "component", "zone", "parameter"))).alias("emit")
        )
        files = (self.accepted("timeseries") if files is None else files).select(
            "file_id", "kind", "duration", "scenario", "header_line_no", "time_pos", "n_header"
        )
        return files.join(wanted, "file_id").checkpoint(eager=True)

    def cells(self, series: DataFrame, files: DataFrame | None = None, with_text: bool = True) -> DataFrame:
        """One row per data line and wanted series of accepted time-series files.

        Columns: file_id, duration, scenario, line_no, time_raw, time, pos, name,
        component, zone, parameter, raw, value.  Without ``with_text``, ``raw`` is left out.
        """
        plan = self.file_plan(series, files)
        # The series' names are joined after the lines are read, so they pass through no Python process.
        lines = self.data_lines(plan.select("file_id", "kind", "header_line_no", "time_pos")).select(
            "file_id", "line_no", "time_raw", "time", *_line_or_fields())
        lists = {"raw": "array<string>", "value": "array<double>"} if with_text else {"value": "array<double>"}
        read = lines.mapInArrow(read_cells if with_text else read_values, "file_id long, line_no int, time_raw string, time timestamp_ntz, " +
                                ", ".join(f"{name} {kind}" for name, kind in lists.items()))
        named = join_file_frame(read, plan.select("file_id", "duration", "scenario", "n_header", "emit"))
        exploded = named.select(
            "file_id", "duration", "scenario", "line_no", "time_raw", "time", "n_header", *lists,
            F.explode("emit").alias("s"),
        )
        return exploded.select(
            "file_id", "duration", "scenario", "line_no", "time_raw", "time", F.col("n_header").alias("width"),
            F.col("s.pos").alias("pos"), F.col("s.name").alias("name"),
            F.col("s.component").alias("component"), F.col("s.zone").alias("zone"),
            F.col("s.parameter").alias("parameter"),
            *[F.get(name, F.col("s.pos") - 1).alias(name) for name in lists],
        )

    def plan_rows(self, accepted_only: bool = True) -> DataFrame:
        """One string row per data line of accepted plan files, addressed by header name.

        Columns: file_id, duration, scenario, line_no, model, indicator, value,
        unit, alias, extras (array of 'name=value'), extra_cells (array of
        struct<name, raw>), and the file's extras layout.
        """
        if accepted_only:
            chosen = self.accepted("plan")
        else:
            chosen = self.file_info.where((F.col("kind") == "plan") & F.col("header_line").isNotNull())
        files = chosen.select(
            "file_id", "kind", "duration", "scenario", "header_line_no", "extras", "n_header",
            *[c.lower() + "_pos" for c in PLAN_COLUMNS],
        )
        data = self.data_lines(files)
        out = data
        for col in PLAN_COLUMNS:
            out = out.withColumn(col.lower(), cell(F.col("fields"), F.col(col.lower() + "_pos")))
        extra_cells = F.transform(
            F.col("extras"),
            lambda x: F.struct(x["name"].alias("name"), cell(F.col("fields"), x["pos"]).alias("raw")),
        )
        out = out.withColumn("extra_cells", extra_cells)
        out = out.withColumn(
            "extras_text",
            F.transform(F.col("extra_cells"), lambda x: F.concat(x["name"], F.lit("="), F.coalesce(x["raw"], F.lit("")))),
        )
        return out.select(
            "file_id", "duration", "scenario", "line_no", "model", "indicator", "value", "unit", "alias",
            F.col("extras_text").alias("extras"), "extra_cells",
        )

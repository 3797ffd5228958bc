"""Track catalogue analytics: rankings, per-artist counts and quality checks.

Every operator takes the raw catalogue (all columns text, as exported) and
returns a DataFrame; none collects data.  Grouped results rely on Spark's
partial (map-side) aggregation, so a hot artist or a heavily repeated line is
combined before the shuffle.  Top-k results use ``orderBy(...).limit(k)``,
which Spark runs as a per-partition top-k merged at the end instead of a full
sort, and every ordering ends in a unique key so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import (
    anchored_decimal,
    composite_rank,
    exact_sum_as_double,
    integer_or_default,
    number_part,
    penalize_unranked,
    read_integer,
    scaled_decimal,
    strip_number_noise,
    suffix_part,
)
from kestrel.functions.text import distinct_names, fold_spelling, split_delimited, split_names, trim_spaces
from kestrel.functions.udfs import composed
from kestrel.operators.ordering import running_totals
from kestrel.storage import ensure_checkpoint_dir

# Column names of the raw catalogue export.
TRACK_ID = "track_id"
TRACK_NAME = "track_name"
CREDIT = "artist_names"
STREAMS = "streams"
CHART_COLUMNS = ("in_spotify_charts", "in_apple_charts", "in_deezer_charts")
FIRST_CHART = CHART_COLUMNS[0]
BPM = "bpm"
DANCEABILITY = "danceability_pct"
# Columns typed when a catalogue is loaded, with their text sources.
RANK_COLUMNS = CHART_COLUMNS + ("in_shazam_charts",)


def with_clean_streams(tracks: DataFrame) -> DataFrame:
    """Trim track names and add ``streams_str``, the stream text with noise removed."""
    return tracks.withColumns(
        {TRACK_NAME: trim_spaces(TRACK_NAME), "streams_str": strip_number_noise(STREAMS)}
    )


def streams_parts(tracks: DataFrame) -> DataFrame:
    """Per line: the first number and first K/M/B suffix of the cleaned stream text."""
    cleaned = strip_number_noise(STREAMS)
    return tracks.select(
        TRACK_ID, number_part(cleaned).alias("num_part"), suffix_part(cleaned).alias("suffix")
    )


def tag_stream_parse(tracks: DataFrame) -> DataFrame:
    """Per line: raw and cleaned stream text, parsed value and a ``rejected`` flag."""
    value = scaled_decimal(STREAMS).cast("double")
    return tracks.select(
        TRACK_ID,
        STREAMS,
        strip_number_noise(STREAMS).alias("streams_str"),
        value.alias("streams_value"),
        value.isNull().alias("rejected"),
    )


def split_parse_failures(tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two views of one plan: lines whose streams parse, and lines that fail.

    Acting on both views reads the input twice; to get both from one read,
    write :func:`tag_stream_parse` partitioned by ``rejected``
    (see :func:`kestrel.plans.tracks.split_parse_failures`).
    """
    tagged = tag_stream_parse(tracks)
    return tagged.filter(~F.col("rejected")), tagged.filter(F.col("rejected"))


def stream_totals(tracks: DataFrame, anchored: bool = False) -> DataFrame:
    """Sum of parsed streams per trimmed track name and raw credit.

    Lines whose streams do not parse are set aside (dropped); every other
    line counts, repeats included.  The lenient parser sums exactly in
    decimal and reports a double; the anchored parser truncates each line to
    an integer and reports a bigint.
    """
    if anchored:
        value = anchored_decimal(STREAMS).try_cast("bigint")
    else:
        value = scaled_decimal(STREAMS)
    parsed = tracks.select(
        trim_spaces(TRACK_NAME).alias("track_name"), F.col(CREDIT).alias("artists"), value.alias("v")
    )
    total = F.try_sum("v") if anchored else exact_sum_as_double("v")
    # Sums skip NULLs, so dropping groups without a parsed line after the
    # aggregation equals dropping unparsed lines before it, and keeps Spark
    # from evaluating the parser twice (once in a pushed-down filter).
    grouped = parsed.groupBy("track_name", "artists").agg(
        total.alias("total_streams"), F.count("v").alias("_parsed")
    )
    return grouped.filter(F.col("_parsed") > 0).drop("_parsed")


def top_tracks_by_streams(tracks: DataFrame, k: int = 5, anchored: bool = False) -> DataFrame:
    """The ``k`` track and credit pairs with the most streams.

    Ties are broken by track name, then credit, ascending with NULL last.
    """
    return (
        stream_totals(tracks, anchored=anchored)
        .orderBy(
            F.desc_nulls_last("total_streams"),
            F.asc_nulls_last("track_name"),
            F.asc_nulls_last("artists"),
        )
        .limit(k)
    )


def top_rows_by_streams(tracks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lines with the most streams when only plain integers count (else 0)."""
    return (
        tracks.select(
            TRACK_ID,
            TRACK_NAME,
            F.col(CREDIT).alias("artists"),
            integer_or_default(STREAMS).alias("streams_int"),
        )
        .orderBy(F.desc("streams_int"), F.asc(TRACK_ID))
        .limit(k)
    )


def adjusted_ranks(tracks: DataFrame) -> DataFrame:
    """The three chart ranks read as integers, with uncharted (0 or unreadable) as 1000."""
    return tracks.select(
        TRACK_ID, *[penalize_unranked(read_integer(c)).alias(c) for c in CHART_COLUMNS]
    )


def with_overall_rating(tracks: DataFrame) -> DataFrame:
    """Lines with adjusted ranks and ``overall_chart_rating``, their sum."""
    ranks = {c: penalize_unranked(read_integer(c)) for c in CHART_COLUMNS}
    rated = tracks.withColumns(ranks)
    return rated.withColumn("overall_chart_rating", composite_rank(*CHART_COLUMNS))


def best_chart_rating(tracks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lines with the lowest sum of the three adjusted chart ranks."""
    return (
        with_overall_rating(tracks)
        .select(
            TRACK_ID,
            TRACK_NAME,
            F.col(CREDIT).alias("artists"),
            *CHART_COLUMNS,
            "overall_chart_rating",
        )
        .orderBy(F.asc("overall_chart_rating"), F.asc(TRACK_ID))
        .limit(k)
    )


def tracks_per_credit(tracks: DataFrame) -> DataFrame:
    """Lines per whole credit string, largest first; ``A, B`` is its own group."""
    return (
        tracks.groupBy(F.col(CREDIT).alias("artists"))
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_last("artists"))
    )


def explode_credits(tracks: DataFrame) -> DataFrame:
    """One row per comma-separated piece of a credit, untrimmed, with its position."""
    return tracks.select(
        TRACK_ID, F.posexplode(split_delimited(CREDIT)).alias("position", "artist")
    )


def artist_chart_appearances(tracks: DataFrame, penalized: bool = False) -> DataFrame:
    """Charted lines per individual artist, largest first.

    A line is charted when its first-platform rank is from 1 to 1000.  With
    ``penalized`` uncharted ranks are first turned into 1000, so uncharted
    lines count too.  Credits are split at every comma and each name trimmed;
    a name twice in one credit counts twice and empty names stay.
    """
    rank = read_integer(FIRST_CHART)
    if penalized:
        rank = penalize_unranked(rank)
    charted = tracks.filter(rank.between(1, 1000))
    artists = charted.select(F.explode(split_names(CREDIT)).alias("artist"))
    return (
        artists.groupBy("artist")
        .agg(F.count(F.lit(1)).alias("chart_appearances"))
        .orderBy(F.desc("chart_appearances"), F.asc("artist"))
    )


def artist_stream_totals(tracks: DataFrame) -> DataFrame:
    """Parsed streams and line count per individual artist, most streams first.

    Each line's credit is split into distinct non-empty trimmed names, so a
    name repeated within one credit counts once for that line.
    """
    value = scaled_decimal(STREAMS)
    per_artist = tracks.select(value.alias("v"), F.explode(distinct_names(CREDIT)).alias("artist"))
    grouped = per_artist.groupBy("artist").agg(
        F.count("v").alias("tracks"), exact_sum_as_double("v").alias("total_streams")
    )
    return grouped.filter(F.col("tracks") > 0).orderBy(F.desc("total_streams"), F.asc("artist"))


def artist_collaborations(tracks: DataFrame) -> DataFrame:
    """For every two artists credited together, the lines that name both, most first.

    A pair is written with the name first in code point order as ``artist_a``.
    A line's pairs are made name by name, so a long credit is never held as a
    list of all its pairs.
    """
    credits = tracks.select(F.array_sort(distinct_names(CREDIT)).alias("names"))
    first = credits.select("names", F.posexplode("names").alias("at", "artist_a"))
    later = F.slice("names", F.col("at") + 2, F.size("names"))
    pairs = first.select("artist_a", F.explode(later).alias("artist_b"))
    counted = pairs.groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("tracks"))
    return counted.orderBy(F.desc("tracks"), "artist_a", "artist_b")


def danceable_tracks(tracks: DataFrame, threshold: int = 79) -> DataFrame:
    """Lines whose danceability is above ``threshold``, highest bpm first (NULL last)."""
    typed = tracks.select(
        TRACK_ID,
        TRACK_NAME,
        read_integer(DANCEABILITY, "int").alias("danceability"),
        read_integer(BPM, "int").alias("bpm"),
    )
    return typed.filter(F.col("danceability") > threshold).orderBy(
        F.desc_nulls_last("bpm"), F.asc(TRACK_ID)
    )


def dedup_lines(tracks: DataFrame, id_column: str = TRACK_ID) -> DataFrame:
    """Collapse lines equal in every column but the id, keeping the smallest id.

    NULL matches NULL and text compares exactly.  ``copies`` is the size of
    each group.  Copies are combined map-side before the shuffle, so even a
    line repeated across a third of the input costs one row per task.
    """
    others = [c for c in tracks.columns if c != id_column]
    grouped = tracks.groupBy(*others).agg(
        F.min(id_column).alias(id_column), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(id_column, *others, "copies")


def quality_report(tracks: DataFrame) -> DataFrame:
    """Per typed column: all lines, empty cells and cells that do not read.

    One pass computes every count; the single wide row is then unpivoted to
    one row per column.
    """
    checks = [(STREAMS, strip_number_noise(STREAMS).rlike("[0-9]"))]
    checks += [(c, read_integer(c).isNotNull()) for c in RANK_COLUMNS + (BPM, DANCEABILITY)]
    aggs = [F.count(F.lit(1)).alias("lines")]
    for name, readable in checks:
        empty = F.col(name).isNull() | (F.col(name) == "")
        aggs.append(F.count_if(empty).alias(f"{name}__empty"))
        aggs.append(F.count_if(~empty & ~readable).alias(f"{name}__unreadable"))
    wide = tracks.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("lines").alias("lines"),
            F.col(f"{name}__empty").alias("empty"),
            F.col(f"{name}__unreadable").alias("unreadable"),
        )
        for name, _ in checks
    ]
    return wide.select(F.inline(F.array(*rows)))


def typed_catalog(tracks: DataFrame, drop_unparsed: bool = True, extra: Sequence[Column] = ()) -> DataFrame:
    """The catalogue typed for analysis, one row per line whose streams parse.

    ``streams`` becomes a double, ranks bigints, bpm and danceability ints,
    track names are trimmed and the credit is kept as ``artists``.  Pass
    ``drop_unparsed=False`` to keep the other lines too, with NULL streams, and
    ``extra`` for more columns over the raw cells.
    """
    value = scaled_decimal(STREAMS).cast("double")
    typed = tracks.select(
        F.col(TRACK_ID).cast("bigint").alias(TRACK_ID),
        trim_spaces(TRACK_NAME).alias("track_name"),
        F.col(CREDIT).alias("artists"),
        value.alias("streams"),
        *[read_integer(c).alias(c) for c in CHART_COLUMNS],
        read_integer(BPM, "int").alias("bpm"),
        read_integer(DANCEABILITY, "int").alias("danceability"),
        *extra,
    )
    return typed.filter(F.col("streams").isNotNull()) if drop_unparsed else typed


def tempo_danceability(tracks: DataFrame) -> DataFrame:
    """Pairs of bpm and danceability where both read as integers."""
    return tracks.select(
        read_integer(BPM).cast("double").alias("x"),
        read_integer(DANCEABILITY).cast("double").alias("y"),
    ).filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def _moments(pairs: DataFrame) -> DataFrame:
    """Count, means and population (co)variances of x and y in one pass."""
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
        # Merging partial variances can leave a tiny rest where all values are equal.
        (F.min("x") < F.max("x")).alias("x_varies"),
        (F.min("y") < F.max("y")).alias("y_varies"),
    )


def bpm_danceability_correlation(tracks: DataFrame) -> DataFrame:
    """Pearson correlation of bpm and danceability, in one aggregation pass.

    NULL when there are fewer than two pairs or either has zero variance.
    Built from population moments, whose ratio equals the sample
    correlation, with an explicit guard instead of a division by zero.
    """
    m = _moments(tempo_danceability(tracks))
    defined = F.col("x_varies") & F.col("y_varies")
    r = F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))
    return m.select(F.col("n").alias("pairs"), F.when(defined, r).alias("correlation"))


def danceability_bpm_regression(tracks: DataFrame) -> DataFrame:
    """Ordinary least squares of danceability on bpm, from one aggregation pass.

    Reports the number of rows, slope, intercept and r2 (one minus residual
    over total sum of squares).  The closed form needs only counts, means
    and (co)variances, so it runs as a single partial aggregation however
    large the catalogue.  Coefficients are NULL with fewer than two rows or
    a constant bpm; r2 is NULL when danceability is constant too.
    """
    m = _moments(tempo_danceability(tracks))
    defined = F.col("x_varies")
    slope = F.col("cxy") / F.col("vx")
    intercept = F.col("my") - slope * F.col("mx")
    fit = F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))
    return m.select(
        F.col("n").alias("rows"),
        F.when(defined, slope).alias("slope"),
        F.when(defined, intercept).alias("intercept"),
        F.when(defined & F.col("y_varies"), fit).alias("r2"),
    )


def artist_average_chart_rank(tracks: DataFrame) -> DataFrame:
    """Per individual artist: lines naming them and their mean adjusted chart rank.

    A line's rank is the mean of its three adjusted platform ranks (uncharted
    counting as 1000), so artists can be compared rather than lines.  Each
    credit is split into distinct non-empty trimmed names; lower is better.
    """
    rated = with_overall_rating(tracks).select(
        "overall_chart_rating", F.explode(distinct_names(CREDIT)).alias("artist")
    )
    per_artist = rated.groupBy("artist").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("overall_chart_rating").alias("_rank_sum")
    )
    # One division of exact integer sums, so equal means compare equal.
    mean = (F.col("_rank_sum") / (F.col("lines") * F.lit(len(CHART_COLUMNS)))).cast("double")
    return per_artist.select("artist", "lines", mean.alias("mean_rank")).orderBy(
        F.asc("mean_rank"), F.asc("artist")
    )


def artist_release_years(tracks: DataFrame) -> DataFrame:
    """Per individual artist and release year: lines and parsed streams.

    Lines whose release year does not read as an integer are set aside.
    Each credit is split into distinct non-empty trimmed names; streams that
    do not parse count as a line but add nothing to the total (NULL when no
    line of the group parses).
    """
    year = read_integer("released_year", "int")
    lines = tracks.select(
        year.alias("released_year"),
        scaled_decimal(STREAMS).alias("v"),
        F.explode(distinct_names(CREDIT)).alias("artist"),
    )
    grouped = lines.groupBy("artist", "released_year").agg(
        F.count(F.lit(1)).alias("tracks"), exact_sum_as_double("v").alias("total_streams")
    )
    return grouped.filter(F.col("released_year").isNotNull()).orderBy("artist", "released_year")


def match_spellings(tracks: DataFrame) -> DataFrame:
    """Give lines that mean the same track one common id, ``same_as``, and count them in ``lines``.

    Titles are compared without regard to case, white space and Unicode form,
    credits as sets of names compared likewise.  The common id is the smallest
    ``track_id``.  A line without a title or without any name is the same as no
    other.

    Each line is reduced to a digest of what is compared, so long titles
    aren't shuffled, and only tracks with several lines are joined back.
    """
    ensure_checkpoint_dir(tracks.sparkSession)
    text = tracks.select(TRACK_ID, *[fold_spelling(composed(c)).alias(c) for c in (TRACK_NAME, CREDIT)])
    read = text.select(TRACK_ID, TRACK_NAME, F.array_sort(distinct_names(CREDIT)).alias("names"))
    # No line break is left in the text, so it can't be mistaken for the separator.
    compared = F.sha2(F.concat_ws("\n", TRACK_NAME, "names"), 256)
    complete = (F.col(TRACK_NAME) != "") & (F.size("names") > 0)
    lines = read.select(TRACK_ID, F.when(complete, F.unhex(compared)).alias("track")).checkpoint()
    known = lines.filter("track is not null")
    repeated = known.groupBy("track").agg(F.min(TRACK_ID).alias("same_as"), F.count(F.lit(1)).alias("lines"))
    matched = known.join(repeated.filter("lines > 1"), "track", "left")
    return matched.unionByName(lines.filter("track is null"), allowMissingColumns=True).select(
        TRACK_ID, F.coalesce("same_as", TRACK_ID).alias("same_as"), F.coalesce("lines", F.lit(1)).alias("lines")
    )


def _tied_positions(values: DataFrame, column: str, order: Column, name: str) -> DataFrame:
    """The mean position of the lines that share each value of ``column``, counted in ``n``."""
    counted = values.groupBy(column).agg(F.sum("n").alias("n"))
    placed = running_totals(counted, [order], sums=["n"])
    return placed.select(column, (F.col("running_n") - (F.col("n") - 1) / 2).alias(name))


def streams_chart_agreement(tracks: DataFrame) -> DataFrame:
    """How far the order of lines by streams agrees with their order by chart rating.

    Returns the number of ``lines`` whose streams parse and the ``rank_correlation``
    of both orders (Spearman's): 1 for the same order, -1 for the opposite one,
    NULL when all lines tie in either.  Equal lines are counted first, so ties
    of any size cost one row.
    """
    ensure_checkpoint_dir(tracks.sparkSession)
    rating = composite_rank(*[penalize_unranked(read_integer(c)) for c in CHART_COLUMNS])
    values = tracks.select(scaled_decimal(STREAMS).alias("v"), rating.alias("rating"))
    values = values.groupBy("v", "rating").agg(F.count(F.lit(1)).alias("n")).checkpoint().filter("v is not null")
    placed = values.join(_tied_positions(values, "v", F.desc("v"), "by_streams"), "v")
    placed = placed.join(_tied_positions(values, "rating", F.asc("rating"), "by_rating"), "rating")
    # The mean position is known exactly, so an order in which all tie has a spread of exactly 0.
    middle = (values.agg(F.sum("n")).scalar() + 1) / 2
    centred = placed.select("n", (F.col("by_streams") - middle).alias("x"), (F.col("by_rating") - middle).alias("y"))
    sums = centred.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
        F.sum(F.expr("n * x * y")).alias("xy"),
        F.sum(F.expr("n * x * x")).alias("xx"),
        F.sum(F.expr("n * y * y")).alias("yy"),
    )
    return sums.select("lines", F.expr("CASE WHEN xx > 0 AND yy > 0 THEN xy / (sqrt(xx) * sqrt(yy)) END").alias("rank_correlation"))

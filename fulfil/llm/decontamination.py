"""Detect benchmark contamination in documents, even when numbers, names or units were changed.

Uses only Spark expressions. Documents and benchmark items are normalized to templates: "Tom ran
5 km" and "Asha ran twelve miles" both become ``<name> ran <number> <unit>``. Sliding windows of
template tokens are hashed into join keys. Matches that place an item at the same document offset
form an *alignment*, which is accepted if its placeholders are consistent: a value repeated in the
item always has the same replacement, and distinct names stay distinct. A window with too few
non-placeholder words to be distinctive must match verbatim.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfil.llm.support.tables import (
    broadcast_if_small,
    coalesce_empty,
    materialize,
    materialize_result,
    select_texts,
)
from fulfil.sources.storage import scratch_folder

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\d++(?:[.,]\d++)*+|[%$€£¥°]"
_NUMBER, _UNIT, _NAME = 1, 2, 3

# English number words, units of measure, and common sentence starters that are not names.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion"
).split()
UNITS = (
    "% percent $ € £ ¥ cent cents dollar dollars euro euros yen "
    "mm cm km meter meters metre metres kilometer kilometers kilometre kilometres "
    "inch inches ft foot feet yard yards mile miles mph "
    "mg kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons "
    "ml liter liters litre litres cup cups gallon gallons ° degree degrees "
    "seconds minute minutes hour hours day days week weeks month months year years"
).split()
NAME_STOPWORDS = (
    "a after all an and are as at before but by calculate can do does each every find for from "
    "given he her his how i if in is it its my no not of on or she so that the their then there "
    "these they this to was we were what when where which while who why will with you your"
).split()


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for flagging a benchmark item as leaked.

    An item is flagged when its matched tokens reach ``min_coverage`` or ``min_tokens``. Items
    shorter than ``window`` must match in full, and those below ``min_item_tokens`` are skipped as
    too short to match reliably.
    """

    window: int = 8
    min_plain_words: int = 4
    min_item_tokens: int = 5
    min_tokens: int = 13
    min_coverage: float = 0.5
    min_consistency: float = 0.8


def _is_placeholder(token: Column) -> Column:
    return token.isin(_NUMBER, _UNIT, _NAME)


def _with_template(texts: DataFrame, detect_names: Column) -> DataFrame:
    """Replace ``text`` with lowercase ``words`` and a ``template`` of placeholders and hashes."""

    def to_template_token(raw_word: Column, word: Column) -> Column:
        is_name = (
            (raw_word != word)
            & ~word.isin(NAME_STOPWORDS)
            & (raw_word != F.upper(raw_word))
        )
        return (
            F.when(
                F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS),
                _NUMBER,
            )
            .when(word.isin(UNITS), _UNIT)
            .when(detect_names & is_name, _NAME)
            .otherwise(F.xxhash64(word))
        )

    return (
        texts.withColumn(
            "written", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("words", F.transform("written", lambda word: F.lower(word)))
        .withColumn("template", F.zip_with("written", "words", to_template_token))
        .drop("text", "written")
    )


def _window_key(start: Column, width: int, config: MatchConfig) -> Column:
    tokens = [F.get("template", start + step) for step in range(width)]
    words = [F.get("words", start + step) for step in range(width)]
    n_plain_words = width - sum(_is_placeholder(token).cast("int") for token in tokens)
    return F.when(
        n_plain_words >= config.min_plain_words, F.xxhash64(*tokens)
    ).otherwise(F.xxhash64(*words))


def _explode_window_starts(width: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    )


def _item_windows(
    items: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    offset, width = F.col("offset"), F.col("width")
    join_key = F.coalesce(
        *[F.when(width == n, _window_key(offset, n, config)) for n in widths]
    )
    return items.withColumn("offset", _explode_window_starts(config.window)).select(
        join_key.alias("key"),
        "item",
        "item_id",
        F.size("words").alias("item_tokens"),
        "offset",
        F.slice("template", offset + 1, width).alias("item_template"),
        F.transform(F.slice("words", offset + 1, width), _hash_word).alias(
            "item_words"
        ),
    )


def _hash_word(word: Column) -> Column:
    return F.xxhash64(word)


def _matched_tokens(
    docs: DataFrame, windows: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Return one row per token of each window that a document shares with a benchmark item."""
    position = F.col("position")
    join_keys = [_window_key(position, width, config) for width in widths]
    matches = (
        _with_template(select_texts(docs).filter("doc_id IS NOT NULL"), F.lit(True))
        .withColumn("position", _explode_window_starts(min(widths)))
        .withColumn(
            "key",
            F.explode(F.array(*join_keys)) if len(join_keys) > 1 else join_keys[0],
        )
        .join(windows, "key")
    )
    step = F.col("step")
    return matches.select(
        "*", F.posexplode("item_template").alias("step", "token")
    ).select(
        "doc_id",
        "item",
        "item_id",
        "item_tokens",
        (position - F.col("offset")).alias("alignment"),
        (F.col("offset") + step).alias("offset"),
        "token",
        F.get("item_words", step).alias("original"),
        _hash_word(F.get("words", position + step)).alias("found"),
    )


def _aggregate_leaks(tokens: DataFrame, config: MatchConfig) -> DataFrame:
    def score_consistency(condition: Column, column: str) -> Column:
        """Return distinct values per distinct (original, found) pair; 1 if each has one mapping."""
        n_values = F.size(F.collect_set(F.when(condition, F.col(column))))
        n_mappings = F.size(
            F.collect_set(F.when(condition, F.xxhash64("original", "found")))
        )
        return F.coalesce(F.try_divide(n_values, n_mappings), F.lit(1.0))

    group_keys = ["doc_id", "item", "item_id", "item_tokens"]
    token = F.col("token")
    scores = score_consistency(_is_placeholder(token), "original"), score_consistency(
        token == _NAME, "found"
    )
    alignments = tokens.groupBy(*group_keys, "alignment").agg(
        F.collect_set("offset").alias("offsets"),
        F.least(*scores).alias("consistency"),
        F.bool_or(F.col("original") != F.col("found")).alias("changed"),
    )
    leaks = (
        alignments.filter(F.col("consistency") >= config.min_consistency)
        .groupBy(*group_keys)
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("offsets")))).alias(
                "matched_tokens"
            ),
            F.bool_or("changed").alias("reparameterised"),
        )
        .withColumn("coverage", F.col("matched_tokens") / F.col("item_tokens"))
    )
    meets_threshold = (F.col("matched_tokens") >= config.min_tokens) | (
        F.col("coverage") >= config.min_coverage
    )
    return leaks.filter(meets_threshold).drop("item", "item_tokens")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find benchmark items that have leaked into documents.

    Returns ``doc_id``, ``item_id``, ``matched_tokens``, ``reparameterised`` and ``coverage`` per
    leak. Matching ignores case and punctuation. Null and empty texts never match, duplicate rows
    count once, documents with a null id are dropped, items with a null id are reported with a null
    ``item_id``, and other columns are ignored. If there are few enough benchmark windows, they are
    broadcast so that only matches are shuffled.
    """
    items = benchmark.select("item_id", coalesce_empty("text").alias("text")).distinct()
    # Names are undetectable in lowercased or uppercased copies, so also index without name detection.
    items = items.select(
        "*",
        F.xxhash64("item_id", "text").alias("item"),
        F.explode(F.lit([True, False])).alias("with_names"),
    )
    items = _with_template(items, F.col("with_names"))
    items = items.filter(F.size("words") >= config.min_item_tokens)
    items = items.withColumn("width", F.least(F.size("words"), F.lit(config.window)))
    with scratch_folder(docs.sparkSession, "decontamination") as scratch:
        items = materialize(items, scratch / "items")
        widths = sorted(items.agg(F.collect_set("width")).first()[0]) or [config.window]
        windows = materialize(
            _item_windows(items, widths, config).distinct(), scratch / "windows"
        )
        tokens = _matched_tokens(docs, broadcast_if_small(windows), widths, config)
        return materialize_result(_aggregate_leaks(tokens, config), "leaks")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, leaked item count and highest-coverage leak."""
    best_match = F.max(F.struct("coverage", "item_id", "reparameterised")).alias("best")
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n"), best_match)
    )
    doc_ids = select_texts(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(leaks, "doc_id", "left").select(
        "doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
    )

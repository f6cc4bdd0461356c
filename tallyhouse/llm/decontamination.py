"""Detect benchmark contamination in a corpus, even when numbers, names or units were changed.

Documents and benchmark items are normalized to templates using only native Spark expressions:
lowercase tokens without punctuation, with numbers, names and units replaced by typed slots. Sliding
windows over the templates are hash-joined, and matches at the same relative offset form an
alignment. An alignment counts only if its slot substitutions are consistent: a rewritten question
that renames Alice to Carol does so throughout.

Any capitalized word is treated as a name. This avoids a name dictionary and also catches names at
the start of a sentence, while the literal tokens in each window keep matches specific.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    initcap,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.rows import broadcast_if_small, document_key, materialize_for_join
from tallyhouse.operators.relational import lookup_join
from tallyhouse.session import materialize

# Units of currency, proportion, length, mass, volume and time. Plurals in -s also match.
UNITS = tuple("""$ € £ ¥ dollar cent euro pound yen % percent ° degree
    mm cm m km millimeter centimeter meter kilometer metre kilometre inch inches foot feet yard mile
    mph mg g kg gram kilogram ounce oz lb ton ml l liter litre gallon pint cup
    second minute hour day week month year""".split())
# Spelled-out English numbers.
NUMBER_WORDS = tuple(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million""".split()
)
# Chinese and Japanese have no spaces between words, so each Han or kana character is a token.
_CJK_RANGES = r"々぀-ヿ㐀-鿿豈-﫿ｦ-ﾟ\x{20000}-\x{323AF}"
_TOKEN_PATTERN = (
    rf"(?:[a-z]++|[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]])++|\p{{L}}\p{{M}}*+"
    r"|[0-9]++(?:[.,][0-9]++)*+|[%°\p{Sc}]"
)
_NUMBER, _NAME, _UNIT = _SLOTS = (1, 2, 3)
# Maximum Bloom filter size in 64-bit words. Each template sets four bits in a single word.
_SIEVE_WORDS = 2**21


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and vocabularies for matching benchmark items.

    An item matches a document if consistent alignments cover ``min_tokens`` of its tokens, or all
    of them. ``window`` consecutive tokens must match, and a shorter item is treated as one window.
    Items with fewer than ``shortest_item`` tokens are indistinguishable from ordinary text and
    never match. Consistency is 1 if slot values map one-to-one and drops with each extra pairing.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 5
    min_consistency: float = 0.75
    units: tuple[str, ...] = UNITS
    number_words: tuple[str, ...] = NUMBER_WORDS


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ID, ``contaminated`` flag, ``n_items`` and ``matches`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match contains ``item_id``,
    ``matched_tokens`` (out of ``item_tokens``) and ``changed_slots``, which is 0 for a verbatim
    copy. Texts are never truncated, and null or empty texts on either side never match. Duplicate
    documents get the same result, duplicate items count once, and all matching items are listed,
    sorted by ID.
    """
    match_struct = struct("item_id", "matched_tokens", "item_tokens", "changed_slots")
    matches_by_key = (
        _find_matches(documents, benchmark, config, id_column, text_column)
        .groupBy("key")
        .agg(sort_array(collect_list(match_struct)).alias("matches"))
    )
    keys = documents.select(
        document_key(documents, id_column, text_column).alias("key")
    )
    matches = coalesce("matches", array())
    return lookup_join(keys, matches_by_key, ["key"]).select(
        col("key.id").alias(id_column),
        isnotnull("matches").alias("contaminated"),
        size(matches).alias("n_items"),
        matches.alias("matches"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    matches = _find_matches(documents, benchmark, config, id_column, text_column)
    contaminated_keys = materialize_for_join(matches.select("key").distinct())
    join_condition = (
        document_key(documents, id_column, text_column) == contaminated_keys["key"]
    )
    return documents.join(contaminated_keys, join_condition, "left_anti")


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return one row per matching pair of document ``key`` and benchmark item."""
    index = materialize(_build_benchmark_index(benchmark, config).hint("rebalance"))
    templates = materialize_for_join(
        index.select("template_hash", "specific").distinct()
    )
    widths = [row.width for row in index.select("width").distinct().collect()] or [
        config.window
    ]

    texts = documents.select(
        document_key(documents, id_column, text_column).alias("key"),
        documents[text_column].alias("text"),
    )
    windows = _explode_windows(
        _tokenize(texts, config).withColumn("width", explode(lit(widths))), config
    )
    candidates = materialize(
        _apply_bloom_filter(windows, index).select(
            "key", "start", "template_hash", _window_values().alias("filled")
        )
    )
    hits = (
        candidates.join(templates, "template_hash")
        .select("key", "start", "filled", _match_hash(col("filled")))
        .join(broadcast_if_small(index), "match_hash")
    )
    # Also score each alignment without its extension, which may run past the copied text.
    extended_hits = _extend_anchors(hits.filter("specific"), candidates, index)
    hit_variants = hits.withColumn("extended", explode(lit([False, True])))
    return _aggregate_hits(
        hit_variants.select(*extended_hits.columns).union(extended_hits), config
    )


def _extend_anchors(
    anchors: DataFrame, candidates: DataFrame, index: DataFrame
) -> DataFrame:
    """Return the slot-heavy windows that match by template at an anchor's alignment offset."""
    offset = (col("start") - col("item_start")).alias("offset")
    return (
        anchors.select("key", "item", "spelling", offset)
        .distinct()
        .join(broadcast_if_small(index.filter(~col("specific"))), ["item", "spelling"])
        .withColumn("start", col("offset") + col("item_start"))
        .join(candidates, ["key", "start", "template_hash"])
        .withColumn("extended", lit(True))
        .drop("offset")
    )


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter windows with a blocked Bloom filter of the item templates (no false negatives).

    The filter has a bounded size, so it can be broadcast even when the benchmark cannot. Only the
    windows that pass are then shuffled, rather than one row for every token in the corpus.
    """
    word_index = pmod(shiftright("template_hash", 24), lit(_SIEVE_WORDS))
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(template_hash, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    mask = expr(" | ".join(bit_exprs))
    bloom_filter = index.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (col("bits").bitwiseAND(mask) == mask)
    return windows.join(broadcast(bloom_filter), might_contain).drop("word", "bits")


def _tokenize(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Replace ``text`` with token hashes (``values``) and their slotted form (``template``)."""
    unit_hashes = [
        xxhash64(lit(unit + suffix)) for unit in config.units for suffix in ("", "s")
    ]
    number_hashes = [xxhash64(lit(word)) for word in config.number_words]

    def to_template_token(token: Column, token_hash: Column) -> Column:
        return (
            when(token_hash.isin(unit_hashes), _UNIT)
            .when(
                token_hash.isin(number_hashes) | _starts_in_range(token, "0", "9"),
                _NUMBER,
            )
            .when(_starts_in_range(token, "a", "z"), token_hash)
            .when(token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), _NAME)
            .otherwise(token_hash)
        )

    return (
        texts.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("values", transform("tokens", lambda token: xxhash64(lower(token))))
        .withColumn("template", zip_with("tokens", "values", to_template_token))
        .drop("text", "tokens")
    )


def _starts_in_range(token: Column, first: str, last: str) -> Column:
    """Check the first character by byte comparison, so most tokens can skip the regex."""
    return (token >= first) & (token < chr(ord(last) + 1))


def _explode_windows(tokenized: DataFrame, config: MatchConfig) -> DataFrame:
    """Emit one row per window of ``width`` tokens, with its ``start`` and ``template_hash``."""
    last_start = size("template") - col("width")
    starts = explode(when(last_start >= 0, sequence(lit(0), last_start)))
    tokens = (
        when(col("width") > offset, get("template", col("start") + offset))
        for offset in range(config.window)
    )
    return tokenized.withColumn("start", starts).withColumn(
        "template_hash", xxhash64(*tokens)
    )


def _window_values() -> Column:
    """Slice the window's token hashes. Apply before shuffling, or each row carries the full text."""
    return F.slice("values", col("start") + 1, col("width"))


def _match_hash(values: Column) -> Column:
    """Build the join key for a window.

    Slot-heavy templates would match any table or headline, so they join on literal values instead.
    """
    literal_hash = xxhash64(values)
    return (
        when(col("specific"), col("template_hash"))
        .otherwise(literal_hash)
        .alias("match_hash")
    )


def _build_benchmark_index(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Index each item's windows in original, lowercase (no names) and title case (all names)."""
    case_variants = array_distinct(array("text", lower("text"), initcap("text")))
    items = benchmark.select("item_id", "text").distinct()
    item_variants = items.select(
        document_key(items, "item_id", "text").alias("item"),
        posexplode(case_variants).alias("spelling", "text"),
    )
    tokenized = (
        _tokenize(item_variants, config)
        .filter(size("template") >= config.shortest_item)
        .withColumn("width", least(size("template"), lit(config.window)))
    )
    slot_offsets = F.filter(
        sequence(lit(0), col("width") - 1),
        lambda offset: get("template", col("start") + offset).isin(*_SLOTS),
    )
    return (
        _explode_windows(tokenized, config)
        .withColumn("slots", slot_offsets)
        .withColumn("specific", 8 * size("slots") <= 5 * col("width"))
        .select(
            "item",
            "spelling",
            size("template").alias("item_tokens"),
            col("start").alias("item_start"),
            "width",
            "slots",
            _window_values().alias("original"),
            "template_hash",
            "specific",
            _match_hash(_window_values()),
        )
    )


def _aggregate_hits(hits: DataFrame, config: MatchConfig) -> DataFrame:
    """Group hits into alignments, then merge each item's consistent alignments into one match.

    Every collected set is bounded by the item's length, regardless of duplicate rows.
    """

    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    def slot_pair(offset: Column) -> Column:
        return struct(
            get("original", offset).alias("was"), get("filled", offset).alias("now")
        )

    item_start = col("item_start")
    pairs = col("pairs")
    alignments = hits.groupBy(
        "key", "item", "item_tokens", "spelling", "extended", col("start") - item_start
    ).agg(
        collect_union(sequence(item_start, item_start + col("width") - 1)).alias(
            "covered"
        ),
        collect_union(transform("slots", slot_pair)).alias("pairs"),
    )
    n_distinct_values = least(
        *(size(array_distinct(pairs[side])) for side in ("was", "now"))
    )
    changed_values = F.filter(pairs, lambda pair: pair["was"] != pair["now"])["was"]
    return (
        alignments.filter(n_distinct_values >= config.min_consistency * size(pairs))
        .groupBy("key", "item", "item_tokens")
        .agg(
            size(collect_union(col("covered"))).alias("matched_tokens"),
            size(collect_union(changed_values)).alias("changed_slots"),
        )
        .filter(col("matched_tokens") >= least("item_tokens", lit(config.min_tokens)))
        .withColumn("item_id", col("item.id"))
    )

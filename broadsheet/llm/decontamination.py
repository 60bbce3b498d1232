"""Benchmark decontamination using DataFrame operations.

Detects benchmark items copied into documents, either verbatim or with different numbers, names and units. Each text
is converted to a template that replaces those three token types with typed placeholders. Sliding windows over the
documents are hash-joined with benchmark windows, in both word and template form. Template matches aligned with an
item count only if their slots are consistent: wherever the item repeats a value, the document must repeat its
substitute. Slot-heavy template windows are extended until they contain the required number of fixed words.

A size-bounded Bloom filter drops nearly all windows map-side, so only likely matches are shuffled, regardless of
benchmark size. A window shared by many templates, such as an instruction, is assigned to one of them, and the others
are detected by their rarer windows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm.documents import (
    select_document_columns,
    broadcast_if_small,
    row_key,
    sanitized_text,
    anti_join_keys,
)
from broadsheet.operators.joins import salted_join
from broadsheet.workspace import materialize, materialize_measured

WINDOW_WORDS = 10
# Shorter items would match by chance. Also the length of the window prefix hashed for the Bloom filter.
MIN_WORDS = 6
# A template with fewer fixed (non-slot) words would match any list of names or table of numbers.
MIN_FIXED_WORDS = 3
# Maximum cell count, which bounds the broadcast size. Each cell has 64 bits for prefix hashes and 64 for lengths.
BLOOM_FILTER_CELLS = 1 << 21

# Scripts without spaces: Thai, Lao, Myanmar, Khmer, the Tai scripts, kana, Bopomofo, Han and Yi.
_UNSPACED_SCRIPTS = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{19DF}\x{1A20}-\x{1AAF}"
    r"\x{3000}-\x{312F}\x{31A0}-\x{A4CF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
# In those scripts, each letter plus its combining marks is one word. Listing a-z first is a fast path for most letters.
WORD_PATTERN = (
    r"[a-z[\p{L}\p{M}&&[^"
    + _UNSPACED_SCRIPTS
    + r"]]]++|\d++(?:[.,]\d++)*+|[\p{N}\p{Sc}%°]|\p{L}\p{M}*+"
)
# Spelled-out numbers.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
# Units whose plural ends in s, then irregular forms, abbreviations and symbols.
_REGULAR_UNITS = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare milligram "
    "gram kilogram kilo ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon second minute "
    "hour day week month year decade cent dollar euro rupee peso degree kelvin volt ampere watt kilowatt joule "
    "calorie newton pascal byte kilobyte megabyte gigabyte"
).split()
UNITS = [form for unit in _REGULAR_UNITS for form in (unit, f"{unit}s")] + (
    "inch inches foot feet penny pence yen yuan percent celsius fahrenheit hertz "
    "mm cm km ft yd mg kg lb lbs oz ml sec min hr hrs mph kph kw kwh hz kb mb gb usd eur gbp $ € £ ¥ % °"
).split()
# Words that are capitalised at the start of a sentence but are not names.
NAME_STOP_WORDS = (
    "a after all an and answer are as at be because before but by calculate can choose compute consider determine "
    "did do does during each every explain find for from given he her his how i if in is it its let my no not now of "
    "on or our question she since so solve some suppose that the their then there these they this those to was we "
    "were what when where which while who whose why will with write you your"
).split()


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Check every row of `docs` (`doc_id`, `text`) against every item of `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `contaminated`, the best-matching `item_id` (lowest on ties, null if none) and the matching
    window counts `n_verbatim`, `n_reparameterised` and `n_inconsistent`. Inconsistent windows match a template but
    fail the slot consistency check and don't count as contamination. Case, punctuation and whitespace are ignored.

    Items shorter than a window must match in full. Null items and items under `MIN_WORDS` words never match. A
    window shared by several items counts once, unless that could cause an item to be missed, in which case it is
    also checked and counted for that item. One item therefore never masks a full copy of another. Null and empty
    texts are clean, long texts are not truncated, and rows with duplicate or null ids are each evaluated on their
    own text.

    A window that is at least half slots matches substituted values only as part of a longer span, up to the whole
    item. Items with fewer than `MIN_FIXED_WORDS` fixed words are plain lists of values and only match verbatim.
    In scripts without spaces, such as Chinese, Japanese and Thai, each letter counts as a word.
    """
    matches = docs.select(row_key().alias("row_key")).join(
        _match_benchmark(docs, benchmark, window_words), "row_key", "left"
    )
    count_cols = ["n_verbatim", "n_reparameterised", "n_inconsistent"]
    results = matches.select("row_key.doc_id", "contaminated", "item_id", *count_cols)
    return results.fillna({"contaminated": False, **dict.fromkeys(count_cols, 0)})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents not flagged by `detect_contamination`, unchanged. Extra columns are dropped."""
    docs = select_document_columns(docs)
    contaminated = _match_benchmark(docs, benchmark, window_words).filter(
        "contaminated"
    )
    return anti_join_keys(docs, row_key(), contaminated.select("row_key"))


def build_templates(texts: DataFrame, key_col: str) -> DataFrame:
    """Tokenise `text` and return `key_col`, the lowercase `words` and a `template` with placeholders for slots."""

    def to_template_word(raw_word: Column, word: Column) -> Column:
        return (
            F.when((word >= "0") & (word < ":") | word.isin(NUMBER_WORDS), "<number>")
            .when(word.isin(UNITS), "<unit>")
            .when((raw_word != word) & ~word.isin(NAME_STOP_WORDS), "<name>")
            .otherwise(word)
        )

    # Sharp s uppercases to SS, so lowercasing alone wouldn't make the two forms match.
    text = F.replace(sanitized_text(), F.lit("ß"), F.lit("ss"))
    tokenized = texts.select(
        key_col, F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("written")
    )
    lowercased = tokenized.withColumn(
        "words", F.transform("written", lambda word: F.lower(word))
    )
    return lowercased.select(
        key_col,
        "words",
        F.zip_with("written", "words", to_template_word).alias("template"),
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return the contamination result and match counts for each `row_key` that shares a window with the benchmark."""
    if window_words < MIN_WORDS:
        raise ValueError(f"A window needs at least {MIN_WORDS} words.")
    item_windows, (lengths,) = materialize_measured(
        _benchmark_windows(benchmark, window_words), F.collect_set("length")
    )
    candidates = _document_windows(
        docs, _build_bloom_filter(item_windows), sorted(lengths) or [window_words]
    )
    matches = candidates.join(
        broadcast_if_small(item_windows.drop("length", "opening")), "window"
    )

    # A run groups a document's matches with one item at one offset, so its size is bounded by the item's length.
    substitutions = F.filter(
        F.arrays_zip("item_words", "words"),
        lambda _, i: _is_placeholder(F.col("template")[i]),
    )
    runs = matches.groupBy(
        "row_key", "item_id", F.col("start") - F.col("item_start")
    ).agg(
        F.size(F.collect_set("start")).alias("windows"),
        F.size(
            F.collect_set(F.when(F.col("words") == F.col("item_words"), F.col("start")))
        ).alias("verbatim"),
        F.array_distinct(F.flatten(F.collect_set(substitutions))).alias("fillings"),
    )
    is_consistent = F.size("fillings") == F.size(
        F.array_distinct("fillings.item_words")
    )
    runs = runs.withColumn(
        "accepted", F.when(is_consistent, F.col("windows")).otherwise(F.col("verbatim"))
    )
    best_match = F.min(
        F.when(F.col("accepted") > 0, F.struct(-F.col("accepted"), "item_id"))
    )
    return runs.groupBy("row_key").agg(
        (F.max("accepted") > 0).alias("contaminated"),
        best_match["item_id"].alias("item_id"),
        F.sum("verbatim").alias("n_verbatim"),
        F.sum(F.col("accepted") - F.col("verbatim")).alias("n_reparameterised"),
        F.sum(F.col("windows") - F.col("accepted")).alias("n_inconsistent"),
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct word or template `window` with its prefix hash (`opening`) and one occurrence.

    Items with the same template form a family. A window has one row per slot repetition pattern in each family
    it is assigned to.
    """
    slots = F.filter("words", lambda _, i: _is_placeholder(F.col("template")[i]))
    has_repeats = F.size("slots") > F.size(F.array_distinct("slots"))
    item_cols = {
        "length": F.greatest(
            F.least(F.size("words"), F.lit(window_words)), F.lit(MIN_WORDS)
        ),
        "fixed": F.array_compact(
            F.transform("template", lambda word, i: F.when(~_is_placeholder(word), i))
        ),
        "family": F.xxhash64("template"),
        "repetition": F.xxhash64(
            F.transform("slots", lambda word: F.array_position("slots", word))
        ),
        "claim": F.struct(
            has_repeats.alias("repeats"), F.size("words").alias("size"), "item_id"
        ),
    }
    items = (
        build_templates(benchmark, "item_id")
        .withColumn("slots", slots)
        .withColumns(item_cols)
    )
    spans = items.withColumn(
        "start", _explode_window_starts(F.col("length"))
    ).withColumn("span", _explode_window_spans())
    windows = _slice_window(
        spans.withColumns(
            {"start": F.col("span.start"), "length": F.col("span.length")}
        )
    )
    occurrence = F.struct(
        "item_id",
        F.col("start").alias("item_start"),
        F.col("words").alias("item_words"),
    )
    entries = (
        windows.withColumn(
            "form",
            F.when(F.col("span.of_template"), F.col("template")).otherwise(
                F.col("words")
            ),
        )
        .withColumns(
            {
                "window": F.array_join("form", " "),
                "opening": _prefix_hash("form", F.lit(0)),
            }
        )
        .groupBy("window", "length", "opening", "family", "repetition")
        .agg(
            F.min(occurrence).alias("place"),
            F.min("claim").alias("claim"),
            F.max(F.col("form") == F.col("template")).alias("is_template"),
        )
    )
    return _prune_window_entries(materialize(entries)).select(
        "window", "length", "opening", "place.*"
    )


def _explode_window_spans() -> Column:
    """Emit one row for the word window at `start` and one for its template span, if any.

    A template span must have more `fixed` words than half the window length. Spans with too few are extended to the
    right, or to the left for an item's last window. Interior spans are extended only if their prefix has a fixed
    word. Any others would contain a span that is already emitted, and a table of numbers would be emitted once per cell.
    """

    def make_span(
        span_start: Column, span_end: Column, is_template: bool = True
    ) -> Column:
        return F.struct(
            span_start.alias("start"),
            (span_end - span_start).alias("length"),
            F.lit(is_template).alias("of_template"),
        )

    start = F.col("start")
    end = F.col("start") + F.col("length")
    min_fixed = (F.col("length") / 2).cast("int") + 1
    slot_count = F.size(
        F.filter(F.slice("template", start + 1, "length"), _is_placeholder)
    )
    next_fixed = F.filter("fixed", lambda position: position >= start)
    extended_end = F.when(
        (start == 0) | (F.get(next_fixed, 0) < start + MIN_WORDS),
        F.try_element_at(next_fixed, min_fixed) + 1,
    )
    extended_start = F.coalesce(F.try_element_at("fixed", -min_fixed), F.lit(0))
    template_span = (
        F.when(F.col("length") - slot_count >= min_fixed, make_span(start, end))
        .when(extended_end.isNotNull(), make_span(start, extended_end))
        .when(
            (end == F.size("words")) & (F.size("fixed") >= MIN_FIXED_WORDS),
            make_span(extended_start, end),
        )
    )
    return F.explode(
        F.array_compact(
            F.array(make_span(start, end, is_template=False), template_span)
        )
    )


def _prune_window_entries(entries: DataFrame) -> DataFrame:
    """Keep only the window-to-family assignments needed for every item to remain detectable.

    A window is owned by the family of an item with no repeated slot values, since it accepts any substitution, or
    otherwise by the family of the shortest item. A family is masked if all its template windows have other owners
    whose slot consistency check could reject it. As a fallback, it keeps the least shared of those windows.
    """
    owner = F.min(F.struct("claim", "family")).alias("owner")
    window_stats = entries.groupBy("window").agg(owner, F.count("*").alias("sharers"))
    is_owner = F.col("owner.family") == F.col("family")
    is_covered = (
        is_owner | ~F.col("owner.claim.repeats") | ~F.col("window").contains("<")
    )
    # A family's template windows are bounded by the item's length. Its word windows are unbounded, so split those up.
    family_spec = Window.partitionBy(
        "family", "repetition", F.when(~F.col("is_template"), F.col("window"))
    )
    is_fallback = ~F.max(is_covered).over(family_spec) & (
        F.col("sharers") == F.min("sharers").over(family_spec)
    )
    assignments = salted_join(entries, window_stats, ["window"], "place", "inner")
    return assignments.withColumn("answers", is_owner | is_fallback).filter("answers")


def _document_windows(
    docs: DataFrame, bloom_filter: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the word and template windows of the given lengths whose prefix hash and length pass the Bloom filter."""
    templates = build_templates(
        docs.select(row_key().alias("row_key"), "text"), "row_key"
    )
    prefix_hashes = F.array(
        _prefix_hash("words", F.col("start")), _prefix_hash("template", F.col("start"))
    )
    probes = templates.withColumn("start", _explode_window_starts(F.lit(MIN_WORDS)))
    probes = probes.select(
        "*", F.posexplode(prefix_hashes).alias("is_template", "opening")
    )
    cell, mask = _bloom_position()
    might_contain = (cell == F.col("cell")) & (F.col("bits").bitwiseAND(mask) == mask)
    candidates = probes.join(F.broadcast(bloom_filter), might_contain).withColumn(
        "length", F.explode(F.lit(lengths))
    )
    has_length_bit = F.col("length_bits").bitwiseAND(_length_bit()) != 0
    windows = _slice_window(
        candidates.filter(
            has_length_bit & (F.col("start") + F.col("length") <= F.size("words"))
        )
    )
    tokens = F.when(F.col("is_template") == 1, F.col("template")).otherwise(
        F.col("words")
    )
    return windows.select(
        "row_key",
        "start",
        "words",
        "template",
        F.array_join(tokens, " ").alias("window"),
    )


def _build_bloom_filter(windows: DataFrame) -> DataFrame:
    cell, mask = _bloom_position()
    cells = windows.groupBy(cell.alias("cell"))
    return cells.agg(
        F.bit_or(mask).alias("bits"), F.bit_or(_length_bit()).alias("length_bits")
    )


def _length_bit() -> Column:
    return F.expr("shiftleft(1L, length % 64)")


def _bloom_position() -> tuple[Column, Column]:
    """Return the cell index from the low bits of the `opening` hash and a three-bit mask from its high bits."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(opening, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    return F.col("opening").bitwiseAND(BLOOM_FILTER_CELLS - 1), F.expr(mask_sql)


def _prefix_hash(tokens_col: str, start: Column) -> Column:
    return F.xxhash64(*[F.get(tokens_col, start + i) for i in range(MIN_WORDS)])


def _explode_window_starts(length: Column) -> Column:
    """Emit one row per start index at which a window of this length fits in `words`."""
    last_start = F.size("words") - length
    return F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))


def _slice_window(df: DataFrame) -> DataFrame:
    """Slice `words` and `template` to the window at `start`."""
    return df.withColumns(
        {
            name: F.slice(name, F.col("start") + 1, "length")
            for name in ("words", "template")
        }
    )


def _is_placeholder(template_word: Column) -> Column:
    return template_word.startswith("<")

"""Detect personal data by bootstrapping from high-confidence seeds, using only Spark SQL.

Regular expressions with validators match email addresses, IP addresses, card numbers and phone
numbers. These are the seeds, along with access keys and labelled values such as ``password: ...``.
The words around each identifier-like token form context patterns, and patterns and tokens form a
bipartite graph over the corpus. Each pattern is scored by the confidence of its tokens, and each
token by its best pattern. A few iterations propagate confidence from the seeds to identifiers that
no seed rule matches. See Agichtein and Gravano, "Snowball" (2000).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.documents import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    digest,
    doc_id,
    bloom_prefilter,
    text_or_empty,
    replace_text,
)
from blotter.llm.expressions import let, prefix_scan
from blotter.operators.keyed import lookup_join
from blotter.scratch import keeping_only_result, materialize

DISCOVERED = "identifier"

# Field names that label credentials and official ID numbers in forms and config files.
FIELD_NAMES = "api.?key|access.?key|iban|passport|passwd|password|secret|ssn|token"
# Published access key formats for common cloud, code hosting and chat services.
KEY_FORMATS = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}|AIza[\w-]{35}|gh[opsu]_\w{36}|xox[bp]-[\w-]{10,}"
)

_CONTEXT_CHARACTERS = 48
_SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


@dataclass(frozen=True)
class _EntityType:
    name: str
    expression: str
    needs: str = ""
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on very long words.
_SEED_ENTITY_TYPES = (
    _EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    _EntityType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_valid=_is_ip_address
    ),
    _EntityType("card", r"[0-9](?:[\x20-]?[0-9])++", is_valid=_is_card_number),
    _EntityType(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", needs="+", is_valid=_is_phone_number
    ),
)
SEED_ENTITY_NAMES = tuple(kind.name for kind in _SEED_ENTITY_TYPES)

# Six or more ASCII letters, digits and connecting punctuation, including at least one digit or "@".
_CANDIDATE_ENTITY_TYPE = _EntityType(
    DISCOVERED,
    r"(?<![\w.%+@/-])(?=[A-Za-z_.%+/-]*+[0-9@])[\w.%+@/-]{5,}[A-Za-z0-9]",
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence from the seeds.

    A pattern's precision is the mean confidence of its distinct tokens, smoothed with a pseudocount
    of ``doubt`` zero-confidence tokens so that a few chance seed matches cannot give a high score.
    A token must reach ``threshold`` to count as personal data and to contribute to the precision
    of other patterns.

    When most tokens are personal data, even "the" has high precision. A pattern is therefore used
    only if at least a fraction ``least_yield`` of its cue's occurrences in the corpus are next to a
    token. A token is a seed if it matches ``key_formats``, or follows one of the lowercase
    ``field_names`` and ``:`` or ``=``. Both settings are regular expressions.
    """

    iterations: int = 3
    threshold: float = 0.7
    doubt: float = 3.0
    least_yield: float = 0.01
    field_names: str = FIELD_NAMES
    key_formats: str = KEY_FORMATS


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the two words before a token, the word before it, and one on each side.

    A word is a run of letters; the surrounding punctuation is part of the ``pattern``. The ``cue``
    is a hash of the words before the token or, if there are none, of the word after it.
    """

    def normalize(context: Column) -> Column:
        return F.regexp_replace(
            F.regexp_replace(F.lower(context), "[0-9]+", "0"), r"\s+", " "
        )

    def add_cue(pattern: Column, index: Column) -> Column:
        words = F.regexp_extract_all(pattern, F.lit(r"\p{L}+"), 0)
        cue = F.xxhash64(F.slice(words, 1, F.when(index == 0, 2).otherwise(1)))
        return F.when(
            pattern.rlike(r"\p{L}"),
            F.struct(pattern.alias("pattern"), cue.alias("cue")),
        )

    def build_patterns(left: Column) -> Column:
        word_regex = r"(?<!\p{L})\p{L}++\P{L}*+"
        unigram, bigram = (
            F.regexp_extract(left, rf"(?:{word_regex}){{{n}}}\z", 0) for n in (1, 2)
        )
        right = F.regexp_extract(
            normalize(F.left(after, F.lit(_CONTEXT_CHARACTERS))), r"^ ?\S+", 0
        )
        slot = F.lit("{}")
        patterns = F.array(
            F.concat(bigram, slot),
            F.concat(unigram, slot),
            F.concat(unigram, slot, right),
        )
        return F.array_distinct(F.array_compact(F.transform(patterns, add_cue)))

    return let(normalize(F.right(before, F.lit(_CONTEXT_CHARACTERS))), build_patterns)


def _extract_mentions(text: Column, kind: _EntityType) -> Column:
    """Return ``kind, start, end, value, patterns`` for each valid leftmost non-overlapping match.

    Spark does not report match offsets, so they are computed as a prefix sum of the lengths of the
    matches and the gaps between them.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(kind.name).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                _extract_context_patterns(gaps[i], gaps[i + 1]).alias("patterns"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        ends = prefix_scan(lengths, lambda a, b: a + b)
        mentions = F.transform(
            ends, lambda end, i: F.when(kind.is_valid(values[i]), build_mention(end, i))
        )
        return F.array_compact(mentions)

    def matches_to_mentions(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, kind.expression))
        return let(gaps, lambda gaps: locate_matches(values, gaps))

    search_text = F.when(text.contains(kind.needs), text).otherwise("")
    return let(
        F.regexp_extract_all(search_text, F.lit(kind.expression), 0),
        matches_to_mentions,
    )


def _drop_overlapping_candidates(mentions: Column) -> Column:
    """Drop the candidates that overlap a seed.

    Mentions are sorted by start offset for seeds and end offset for candidates. A candidate then
    overlaps a seed if any preceding seed ends after the candidate starts.
    """

    def is_seed(mention: Column) -> Column:
        return mention.kind != DISCOVERED

    def add_sort_key(mention: Column) -> Column:
        sort_key = F.when(is_seed(mention), mention.start).otherwise(mention.end)
        return F.struct(sort_key, is_seed(mention), mention.alias("mention"))

    def drop_overlaps(ordered: Column) -> Column:
        seed_ends = F.transform(
            ordered, lambda m: F.when(is_seed(m), m.end).otherwise(0)
        )
        return let(
            prefix_scan(seed_ends, F.greatest),
            lambda max_ends: F.filter(
                ordered, lambda m, i: is_seed(m) | (max_ends[i] <= m.start)
            ),
        )

    return let(F.sort_array(F.transform(mentions, add_sort_key)).mention, drop_overlaps)


def scan_mentions(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, digest, mentions`` with all seeds and the candidates that overlap no seed."""

    def extract_all_mentions(text: Column) -> Column:
        return F.concat(
            *[
                _extract_mentions(text, kind)
                for kind in (*_SEED_ENTITY_TYPES, _CANDIDATE_ENTITY_TYPE)
            ]
        )

    search_text = F.when(text_or_empty().rlike("[0-9@]"), text_or_empty()).otherwise("")
    mentions = _drop_overlapping_candidates(let(search_text, extract_all_mentions))
    return docs.select(doc_id(), digest(), mentions.alias("mentions"))


def _edges(
    mentions: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    """Return ``value, kind, pattern, cue, is_seed`` edges, deduplicated across documents."""
    edges = materialize(
        mentions.select("value", "kind", F.inline_outer("patterns")).distinct()
    )
    is_field = F.col("pattern").rlike(rf"^(?:{settings.field_names})\W*[:=]\W*\{{\}}\z")
    is_access_key = F.col("value").rlike(rf"^(?:{settings.key_formats})\z")
    seed_values = edges.filter(is_field | is_access_key).select("value")
    if seeds is not None:
        seed_values = seed_values.unionByName(seeds.select("value"))
    flagged = lookup_join(
        edges, seed_values.distinct().withColumn("known", F.lit(True)), ["value"]
    )
    is_seed = (F.col("kind") != DISCOVERED) | F.col("known").isNotNull()
    return materialize(flagged.select(*edges.columns, is_seed.alias("is_seed")))


def _count_cues(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """Return corpus-wide ``cue, occurrences`` for ``cues`` and any Bloom filter false positives."""

    def to_bigrams(words: Column) -> Column:
        return F.arrays_zip(
            F.array_prepend(words, "").alias("previous"), words.alias("word")
        )

    bigrams = let(F.split(F.lower(text_or_empty()), r"\P{L}+"), to_bigrams)
    words = (
        docs.select(F.inline(bigrams))
        .toDF("previous", "word")
        .filter(F.col("word") != "")
    )
    ngram_hashes = F.stack(F.lit(2), F.xxhash64("word"), F.xxhash64("previous", "word"))
    matched_cues = bloom_prefilter(words.select(ngram_hashes.alias("cue")), cues, "cue")
    return matched_cues.groupBy("cue").agg(F.count("*").alias("occurrences"))


def _filter_informative_edges(
    docs: DataFrame, mentions: DataFrame, edges: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Keep edges whose pattern could discover a new token and whose cue meets ``least_yield``."""
    n_tokens = F.col("tokens")
    candidate_patterns = materialize(
        edges.dropna(subset="pattern")
        .groupBy("pattern", "cue")
        .agg(F.count("*").alias("tokens"), F.every("is_seed").alias("spent"))
        .filter(
            ~F.col("spent")
            & (n_tokens / (n_tokens + settings.doubt) >= settings.threshold)
        )
    )
    mention_cues = mentions.select(
        F.explode(F.array_distinct("patterns.cue")).alias("cue")
    )
    informative_cues = (
        _count_cues(docs, candidate_patterns)
        .join(mention_cues.groupBy("cue").count(), "cue")
        .filter(F.col("count") >= settings.least_yield * F.col("occurrences"))
    )
    patterns = lookup_join(
        candidate_patterns, informative_cues.select("cue"), ["cue"], "left_semi"
    )
    return materialize(
        lookup_join(edges, patterns.select("pattern"), ["pattern"], "left_semi")
    )


def _score_patterns(
    edges: DataFrame, identifiers: DataFrame | None, smoothing: float
) -> DataFrame:
    """Return ``pattern, precision`` from the ``confidence`` of the ``identifiers`` found so far."""
    if identifiers is None:
        scored_edges = edges.withColumn("confidence", F.lit(0.0))
    else:
        scored_edges = lookup_join(
            edges, identifiers.select("value", "confidence"), ["value"]
        )
    confidence = F.when(F.col("is_seed"), 1.0).otherwise(F.zeroifnull("confidence"))
    precision = F.round(F.sum(confidence) / (F.count("*") + smoothing), 9)
    return scored_edges.groupBy("pattern").agg(precision.alias("precision"))


@keeping_only_result
def discover_identifiers(
    docs: DataFrame,
    scanned: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``value, confidence, pattern`` for candidate tokens classified as personal data.

    ``scanned`` is the output of ``scan_mentions(docs)``. ``seeds`` optionally lists candidate tokens
    known to be personal data in a ``value`` column. Edges are deduplicated across documents, so
    duplicate text does not inflate a pattern's precision.
    """
    mentions = scanned.select(F.inline("mentions"))
    edges = _edges(mentions, seeds, settings)
    informative_edges = _filter_informative_edges(docs, mentions, edges, settings)
    candidates = edges.filter(F.col("kind") == DISCOVERED)
    confidence = (
        F.when(F.col("is_seed"), 1.0).otherwise(F.col("precision")).alias("confidence")
    )
    identifiers, total = None, None
    for _ in range(max(settings.iterations, 1)):
        patterns = _score_patterns(informative_edges, identifiers, settings.doubt)
        reliable_patterns = patterns.filter(F.col("precision") >= settings.threshold)
        identifiers = materialize(
            lookup_join(candidates, reliable_patterns, ["pattern"])
            .filter(confidence.isNotNull())
            .groupBy("value")
            .agg(F.max(F.struct(confidence, "pattern")).alias("best"))
            .select("value", "best.*")
        )
        previous_total = total
        total = identifiers.agg(F.round(F.sum("confidence"), 6)).first()[0]
        if total == previous_total:
            break
    return identifiers


def _spans_of_kind(kind: str) -> Column:
    mentions = F.filter("mentions", lambda mention: mention.kind == kind)
    return F.transform(
        mentions, lambda mention: mention.dropFields("value", "patterns")
    )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id, digest, spans`` for every row. Null or empty text has no spans.

    A span is ``kind, start, end``, with offsets in code points and an exclusive end. Spans are
    ordered by kind (``SEED_ENTITY_NAMES``, then ``DISCOVERED``) and then by start. Seeds of
    different kinds may overlap.
    """
    scanned = materialize(scan_mentions(docs))
    candidates = scanned.select(*DOC_KEY_COLUMNS, F.inline("mentions")).filter(
        F.col("kind") == DISCOVERED
    )
    identifiers = discover_identifiers(docs, scanned, seeds, settings)
    discovered = (
        lookup_join(candidates, identifiers, ["value"], "left_semi")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias(
                "discovered"
            )
        )
    )
    seed_spans = map(_spans_of_kind, SEED_ENTITY_NAMES)
    spans = F.concat(*seed_spans, F.coalesce("discovered", F.array().cast(_SPANS_TYPE)))
    return lookup_join(scanned, discovered, DOC_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS, spans.alias("spans")
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag for its kind, such as ``[EMAIL]``. Overlaps share one tag."""

    def rebuild_text(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so a leading U+FEFF in the slice is not mistaken for one.
            encoded = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), encoded), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            tag = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= prev_end, F.concat(slice_text(prev_end, span.start), tag)
            )

        suffix = slice_text(F.zeroifnull(F.array_max(max_ends)), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not have to scan from the start of the text.
        precomputed = F.struct(
            F.encode(text, "UTF-32").alias("wide"),
            prefix_scan(sorted_spans.end, F.greatest).alias("reach"),
        )
        return let(
            precomputed,
            lambda values: rebuild_text(values.wide, sorted_spans, values.reach),
        )

    def add_sort_key(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("start", "end", "kind")]
        return F.struct(fields[0], (-span.end).alias("longest_first"), *fields[1:])

    return let(F.sort_array(F.transform(spans, add_sort_key)), mask_sorted_spans)


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Mask personal data with ``mask_spans``. Documents without any are returned unchanged."""
    detections = (
        find_personal_data(docs, seeds, settings).filter(F.size("spans") > 0).distinct()
    )
    row, spans = F.col("row"), F.col("spans")
    redacted = let(
        mask_spans(row.text, spans), lambda text: replace_text(docs, row, text)
    )
    output_row = F.when(spans.isNull(), row).otherwise(redacted)
    return join_doc_results(docs, materialize(detections)).select(
        F.inline(F.array(output_row))
    )

"""Find and remove benchmark passages by streaming documents through a suffix automaton.

Words are runs of a-z, digits and non-ASCII characters, after lower-casing A-Z. A match with a
benchmark item qualifies once it reaches the length threshold or covers enough of that item.

Items are split into blocks of bounded size, each with its own automaton and its own pass over the
documents. A single block needs no document shuffle. With multiple blocks, the earlier passes
materialize only their matches, which are then joined to the rows of the last pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sitetally.llm.buffers import (
    Words,
    lengths_to_offsets,
    byte_class,
    concatenate_lists,
    flatten,
    to_list_array,
    offsets_to_row_indices,
    iter_row_slices,
    split_words,
)
from sitetally.llm.suffix_automaton import NO_STATE, ROOT, SuffixAutomaton
from sitetally.llm.tasks import MIB, WorkerSingleton, map_texts
from sitetally.runtime import materialize

WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
FIRSTS = ("first_word", "first_byte")
ENDS = ("end_word", "end_byte")
SPANS_TYPE = (
    "array<struct<first_word: long, first_byte: int, end_word: long, end_byte: int>>"
)
MATCHES_SCHEMA = (
    f"n_words long, longest_match long, item_ids array<string>, spans {SPANS_TYPE}"
)
WINDOW_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for qualifying matches and flagging contaminated documents.

    In each Python worker, an automaton uses about 15 times as much memory as its block of items.
    """

    match_words: int = 13
    item_coverage: float = 1.0
    document_percent: int = 5
    block_bytes: int = 12 * MIB

    def __post_init__(self) -> None:
        if self.match_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "match_words must be positive, and item_coverage within (0, 1]"
            )


def compute_benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return benchmark overlap metrics for each input row, with ``doc_id`` and:

    - ``n_words`` and ``n_hit``: the number of words in total and within qualifying matches.
    - ``spans``: the merged qualifying matches, as word ranges and UTF-8 byte ranges.
    - ``longest_match``: the word count of the longest qualifying match with a single item, or 0.
    - ``item_ids``: the distinct ids of the matched items, as sorted strings; a null id becomes "".
    - ``contaminated``: whether ``n_hit`` is positive and at least ``document_percent`` percent of
      ``n_words``.

    Null or empty texts have no words and never match. Rows are evaluated independently, so null
    and duplicate ids pass through.
    """
    matched = _match_documents(docs.select("doc_id", "text"), items, config)
    return matched.select("row.doc_id", *matched.drop("row").columns)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop contaminated documents and remove the matched spans from the rest.

    All columns are preserved. Each span is replaced with a newline, and ``n_chars`` is recomputed
    if the column exists. Documents without a match are unchanged.
    """
    text = _remove_spans(col("row.text"), col("spans"))
    edited = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        edited = edited.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("n_hit") > 0, edited).otherwise(col("row"))
    clean_docs = _match_documents(docs, items, config).where(~col("contaminated"))
    return clean_docs.select(row.alias("row")).select("row.*")


class _Matcher:
    """A suffix automaton over benchmark items, indexed by *window* (a minimal qualifying match).

    A window is identified by its state and width. Each maps to the items that contain it and links,
    through ``narrower``, to the next shorter window that is a suffix of it.
    """

    def __init__(self, block: pa.Table, match_words: int, coverage: float) -> None:
        tokens, offsets, self.vocabulary = _tokenize(block["text"].combine_chunks())
        self.automaton = SuffixAutomaton(tokens, offsets)
        widths = np.minimum(match_words, np.ceil(coverage * np.diff(offsets))).astype(
            np.int32
        )
        self.shortest = widths.min(where=widths > 0, initial=match_words)

        keys, item_indices = self._windows(tokens, offsets, widths)
        order = np.argsort(keys)
        keys = keys[order]
        key_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        self.ids = block["item_id"].combine_chunks()
        self.items = to_list_array(
            item_indices[order], np.append(key_starts, len(keys))
        )
        states, self.widths = (
            part.astype(np.int32) for part in np.divmod(keys[key_starts], 1 << 32)
        )

        window_ids = np.arange(len(states), dtype=np.int32)
        widest_by_state = np.full(len(self.automaton.link), NO_STATE, np.int32)
        np.maximum.at(widest_by_state, states, window_ids)
        self.widest = self.automaton.inherited(widest_by_state)
        same_state = np.diff(states, prepend=ROOT) == 0
        self.narrower = np.where(
            same_state, window_ids - 1, self.widest[self.automaton.link[states]]
        )

    def match(self, texts: pa.Array) -> list:
        words = split_words(texts, WORD_BYTES)
        tokens = (
            pc.index_in(words.values, self.vocabulary).fill_null(NO_STATE).to_numpy()
        )
        longest = np.zeros(len(texts), np.int64)
        coverage_deltas = np.zeros(len(tokens) + 1, np.int64)
        match_keys = [np.zeros(0, np.int64)]
        for positions, lengths, windows in self._occurrences(tokens, words.bounds):
            rows = np.searchsorted(words.bounds, positions, "right") - 1
            np.maximum.at(longest, rows, lengths)
            np.add.at(coverage_deltas, positions + 1 - self.widths[windows], 1)
            coverage_deltas[positions + 1] -= 1
            match_keys.append(np.unique(rows << 32 | windows))

        rows, windows = np.divmod(np.unique(np.concatenate(match_keys)), 1 << 32)
        row_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        items = concatenate_lists(self.items.take(windows), row_offsets)
        spans = _find_matched_spans(
            np.cumsum(coverage_deltas[:-1]) > 0, words, flatten(texts)[1]
        )
        return [np.diff(words.bounds), longest, self._distinct_ids(items), spans]

    def _windows(
        self, tokens: np.ndarray, offsets: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a packed (state, width) key and an item index for every window of every item."""
        window_offsets = lengths_to_offsets(
            (np.diff(offsets) - widths + 1) * (widths > 0)
        )
        keys = np.zeros(window_offsets[-1], np.int64)
        item_indices = offsets_to_row_indices(window_offsets).astype(np.int32)
        for batch_start in range(0, len(keys), WINDOW_BATCH_SIZE):
            batch = item_indices[batch_start : batch_start + WINDOW_BATCH_SIZE]
            starts = (
                offsets[batch]
                + np.arange(batch_start, batch_start + len(batch))
                - window_offsets[batch]
            )
            states = np.full(len(batch), ROOT)
            for step in range(widths[batch].max()):
                active = widths[batch] > step
                states[active] = self.automaton.move(
                    states[active], tokens[starts[active] + step]
                )
            keys[batch_start : batch_start + len(batch)] = states << 32 | widths[batch]
        return keys, item_indices

    def _occurrences(self, tokens: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield batches of window matches as (end positions, longest match lengths, window ids)."""
        # Out-of-vocabulary words reset the automaton, so only long runs without one can match.
        resets = np.append(True, tokens == NO_STATE)
        resets[offsets] = True
        run_ids = np.cumsum(resets[:-1])
        positions = np.flatnonzero(
            (np.bincount(run_ids) >= self.shortest)[run_ids] & (tokens != NO_STATE)
        )
        positions = np.insert(positions, np.flatnonzero(resets[positions]), NO_STATE)
        states, lengths = self.automaton.stream(
            np.where(positions < 0, NO_STATE, tokens[positions])
        )

        windows = self.widest[states]
        while len(active := np.flatnonzero(windows != NO_STATE)):
            positions = positions[active]
            lengths = lengths[active]
            windows = windows[active]
            is_match = self.widths[windows] <= lengths
            yield positions[is_match], lengths[is_match], windows[is_match]
            windows = self.narrower[windows]

    def _distinct_ids(self, items: pa.ListArray) -> pa.ListArray:
        pairs = (
            items.value_parent_indices().to_numpy() << 32 | items.flatten().to_numpy()
        )
        rows, item_indices = np.divmod(np.unique(pairs), 1 << 32)
        return to_list_array(
            self.ids.take(item_indices),
            lengths_to_offsets(np.bincount(rows, minlength=len(items))),
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the token ids of all texts, the offsets of each text, and the vocabulary."""
    chunks, lengths = [], []
    for row_slice in (slice(0), *iter_row_slices(flatten(texts)[1], MIB)):
        words = split_words(texts[row_slice], WORD_BYTES)
        chunks.append(words.values.dictionary_encode())
        lengths.append(np.diff(words.bounds))
    encoded = pa.concat_arrays(chunks)
    return (
        encoded.indices.to_numpy(),
        lengths_to_offsets(np.concatenate(lengths)),
        encoded.dictionary,
    )


def _find_matched_spans(
    is_matched: np.ndarray, words: Words, text_starts: np.ndarray
) -> pa.ListArray:
    """Return the runs of consecutive matched words in each text, as ``SPANS_TYPE``."""
    continues_span = np.append(is_matched, False) & np.append(False, is_matched)
    continues_span[words.bounds] = False
    first_words = np.flatnonzero(is_matched & ~continues_span[:-1])
    last_words = np.flatnonzero(is_matched & ~continues_span[1:])
    offsets = np.searchsorted(first_words, words.bounds)
    word_base = words.bounds[offsets_to_row_indices(offsets)]
    byte_base = text_starts[offsets_to_row_indices(offsets)]
    end_bytes = words.starts[last_words] + np.diff(flatten(words.values)[1])[last_words]
    fields = (
        first_words - word_base,
        words.starts[first_words] - byte_base,
        last_words + 1 - word_base,
        end_bytes - byte_base,
    )
    return to_list_array(pa.StructArray.from_arrays(fields, [*FIRSTS, *ENDS]), offsets)


def _match_documents(
    docs: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return each document as a ``row`` struct, with its matches across all item blocks."""
    *earlier_blocks, last_block = _split_item_blocks(items, config.block_bytes)
    matched = _match_block(
        docs.select(struct("*").alias("row"), "text"), last_block, config
    )
    if earlier_blocks:
        keyed_docs = docs.select(_key(struct("doc_id", "text")), "text")
        block_matches = (
            _match_block(keyed_docs, block, config) for block in earlier_blocks
        )
        earlier_matches = [
            materialize(df.where("longest_match > 0").distinct())
            for df in block_matches
        ]
        matched = _merge_matches(matched, earlier_matches)

    span_lengths = transform(
        "spans", lambda span: span["end_word"] - span["first_word"]
    )
    with_counts = matched.withColumns(
        {
            "item_ids": sort_array(array_distinct("item_ids")),
            "n_hit": aggregate(span_lengths, lit(0).cast("long"), add),
        }
    )
    meets_threshold = 100 * col("n_hit") >= config.document_percent * col("n_words")
    return with_counts.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def _split_item_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    distinct_items = items.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        col("text").cast("binary"),
    ).distinct()
    num_blocks = (
        distinct_items.agg(F.sum(length("text"))).first()[0] or 0
    ) // block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), num_blocks)
    return [distinct_items.where(block_id == i) for i in range(num_blocks)]


def _match_block(
    df: DataFrame, block: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Match rows against one item block, replacing ``text`` with the ``MATCHES_SCHEMA`` columns."""
    matcher = WorkerSingleton(
        df.sparkSession,
        _Matcher,
        block.toArrow(),
        config.match_words,
        config.item_coverage,
    )
    passthrough_cols = df.drop("text").columns
    return map_texts(
        df,
        "text",
        lambda texts: matcher.get().match(texts),
        MATCHES_SCHEMA,
        passthrough_cols,
    )


def _key(row: Column) -> Column:
    """Build the join key. Matches depend only on the text; the id avoids skew from duplicates."""
    return struct(
        row["doc_id"].alias("id"), sha2(row["text"], 256).alias("text")
    ).alias("key")


def _merge_matches(df: DataFrame, earlier_matches: list[DataFrame]) -> DataFrame:
    """Merge the matches from earlier passes into each row's matches."""
    matches_by_key = (
        reduce(DataFrame.union, earlier_matches)
        .groupBy("key")
        .agg(collect_list(struct("longest_match", "item_ids", "spans")).alias("others"))
    )
    joined = df.select("*", _key(col("row"))).join(
        materialize(matches_by_key), "key", "left"
    )

    def concat_matches(name: str) -> Column:
        return coalesce(concat(name, F.flatten(f"others.{name}")), name)

    return _with_merged_spans(joined, concat_matches("spans")).select(
        "row",
        "n_words",
        greatest("longest_match", array_max("others.longest_match")).alias(
            "longest_match"
        ),
        concat_matches("item_ids").alias("item_ids"),
        "spans",
    )


def _with_merged_spans(df: DataFrame, spans: Column) -> DataFrame:
    """Merge overlapping and adjacent spans.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """
    with_endpoints = df.withColumns(
        {name: sort_array(spans[name]) for name in (*FIRSTS, *ENDS)}
    )

    def has_gap_before(i: Column) -> Column:
        return coalesce(get("first_word", i) > get("end_word", i - 1), lit(True))

    starts = (
        F.filter(name, lambda _, i: has_gap_before(i)).alias(name) for name in FIRSTS
    )
    ends = (
        F.filter(name, lambda _, i: has_gap_before(i + 1)).alias(name) for name in ENDS
    )
    return with_endpoints.withColumn("spans", arrays_zip(*starts, *ends))


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_unmatched(content: Column) -> Column:
        return zip_with(
            array_prepend(spans["end_byte"], 0),
            array_append(spans["first_byte"], length(content)),
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    # Wrap the text in an array so that it is cast to binary once rather than once per span.
    return array_join(
        F.flatten(transform(array(text.cast("binary")), extract_unmatched)), "\n"
    )

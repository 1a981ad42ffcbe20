"""Passage-level deduplication: remove exact and near-duplicate passages of earlier documents.

1. *Seed.* Join the word k-mer minimizers of all texts. Each is matched only to its first occurrence
   in the corpus, so the number of matches is linear, not quadratic, in the number of copies.
2. *Match contexts.* A seed may first occur in a text that lacks the surrounding passage. Each long
   seed therefore also carries its *context*, the passage-sized windows that selected it, which is
   matched to its own first occurrence. Individual windows are emitted only when a seed has several
   distinct contexts, and only for the first occurrence of each. No exact duplicate is missed, and
   copies emit no windows.
3. *Chain.* Order the matches between two documents into collinear chains with gap costs.
4. *Align.* Join each chain and an excerpt of the source's word hashes to the target document, and
   align the two. Remove spans that meet the length and similarity thresholds.
5. *Dense search.* The sparse search above handles copies cheaply but can miss edited passages.
   Match every remaining k-mer against all its earlier contexts (see ``seeding``), then chain and
   align those matches too.

Only texts that have alignment candidates (the ``leads`` column) or emit windows are shuffled.
Selecting those texts and the sources shuffles all texts if their ids are too large to broadcast.
Everything else operates on hashes, and each search deletes its intermediate tables before the next
one starts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from iocflow.llm.batches import (
    binary_array,
    map_text,
    find_run_starts,
    split_batches,
    expand_ragged_indices,
)
from iocflow.llm.chaining import (
    Alignment,
    Anchor,
    align_chain,
    find_alignable_positions,
    chains,
    find_exact_matches,
    find_passage_around_anchor,
)
from iocflow.llm.columns import to_valid_utf8
from iocflow.llm.seeding import CACHED_BYTES, DenseSeeds
from iocflow.llm.shipping import Batches, map_batches
from iocflow.llm.sieve import SEEKS, HashBatches, HashFilter, find_repeated_hashes
from iocflow.llm.words import SpanHasher, TokenizedTexts, all_but_space
from iocflow.operators.keyed import union_by_name
from iocflow.operators.skew import counted_join, lookup_join
from iocflow.settings import unless_set
from iocflow.sources.files import StoragePath
from iocflow.sources.scratch import materialize, create_scratch_dir

RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed_words bigint,
    passages array<struct<
        start int, end int, words int, source_id bigint, source_word int, similarity double
    >>,
    text string
"""

_MARKED_SCHEMA = f"{RESULT_SCHEMA}, copied binary"
_SPAN_SCHEMA = "doc_id bigint, hash bigint, start int, length int"
_SEED_SCHEMA = (
    f"{_SPAN_SCHEMA}, context_hash bigint, context_start int, context_length int"
)
_CHAIN_SCHEMA = (
    "doc_id bigint, source_id bigint, first int, last int, chains array<array<int>>"
)
_HASH_BYTES = 4
# Typical word size, including the trailing space. Used only for sizing; results don't depend on it.
_WORD_BYTES = 6
# Prefiltering this many words against a source costs about as much as aligning one chain.
_SCREENED_WORDS = 1_000
# Free disk space: a step's shuffle files are no longer needed once its table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class PassageSearch:
    """Find duplicate passages of at least ``min_words`` words and ``min_similarity`` similarity.

    Words are split on whitespace and compared in lower case. Similarity is the fraction of words
    that need no edit. Any run of ``min_words`` words that occurs in an earlier document is found.

    A near-duplicate passage must start and end with matching words, so unrelated adjacent text
    can't pad a short one. It is found regardless of where its edits are or which texts contain
    fragments of it. A prefix or suffix whose matches don't offset its edit cost may be retained if
    the rest qualifies as a passage without it.

    ``seed_words``, ``seed_window`` and ``long_seed_words`` tune the initial sparse search. The
    dense search derives its seeds from ``min_words`` and ``min_similarity``.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    seed_window: int = 16
    long_seed_words: int = 16

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove passages duplicated from documents with lower ids, keeping the first occurrence.

        Each output row has ``doc_id``, ``n_words``, ``n_removed_words``, the removed ``passages``
        and the deduplicated ``text``. Each passage has its ``start`` and exclusive ``end`` in code
        points of the original text, its length in ``words``, its ``source_id``, its starting
        ``source_word`` in that source, and its ``similarity``.

        Passages from different sources may overlap. Null texts stay null. Rows with a null id pass
        through unchanged and are never used as a source. Rows that share an id are treated as one
        document, and duplicates within a document are not detected.
        """
        spark = docs.sparkSession
        text_col = col("text").cast("string")
        docs = docs.select(col("doc_id").cast("bigint"), text_col)
        total_words = (
            docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // _WORD_BYTES
        empty_passages = array().cast(
            StructType.fromDDL(RESULT_SCHEMA)["passages"].dataType
        )
        df = docs.withColumns({"passages": empty_passages, "copied": lit(b"")})
        with unless_set(spark, _SHUFFLE_CLEANUP_CONF):
            with create_scratch_dir(spark).staging() as staging_dir:
                matches_df = self._matches(
                    _filter_searchable_docs(df), total_words, staging_dir
                )
                candidates_df = self._leads(
                    docs, matches_df, self._least_evidence, staging_dir
                )
                joined_df = _join_candidates(
                    df, materialize(candidates_df, staging_dir)
                )
                marked_df = materialize(
                    self._follow(joined_df, is_final=False).select(df.columns)
                )
            df = marked_df.unionByName(_exclude_docs(df, marked_df))
            with create_scratch_dir(spark).staging() as staging_dir:
                matches_df = self._dense_seeds.matches(
                    _filter_searchable_docs(df), total_words, staging_dir
                )
                candidates_df = materialize(
                    self._leads(docs, matches_df, self._dense_seeds.length, staging_dir)
                )
        df = union_by_name(
            [_join_candidates(df, candidates_df), _exclude_docs(df, candidates_df)]
        ).drop("copied")
        return self._follow(df, is_final=True)

    @cached_property
    def _dense_seeds(self) -> DenseSeeds:
        return DenseSeeds(self.min_words, self.min_similarity)

    def _leads(
        self,
        docs: DataFrame,
        matches_df: DataFrame,
        min_matched_words: int,
        staging_dir: StoragePath,
    ) -> DataFrame:
        """Return the candidates (``leads``) per ``doc_id`` with at least ``min_matched_words``."""
        chains_df = map_batches(
            matches_df,
            lambda batches: self._chain(batches, min_matched_words),
            _CHAIN_SCHEMA,
        )
        return self._with_excerpts(
            docs, materialize(chains_df, staging_dir), staging_dir
        )

    def _follow(self, df: DataFrame, is_final: bool) -> DataFrame:
        """Align each row's candidates and extend ``passages``. Only the final pass removes text."""
        df = df.withColumns({"is_null": isnull("text"), "text": to_valid_utf8()})
        schema_ddl = RESULT_SCHEMA if is_final else _MARKED_SCHEMA
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        return map_batches(
            df, lambda batches: self._cut(batches, arrow_schema, is_final), schema_ddl
        )

    def _matches(
        self, docs: DataFrame, total_words: int, staging_dir: StoragePath
    ) -> DataFrame:
        """Return the ``matches`` between each ``doc_id`` and earlier ``source_id``, as flattened
        (start, source start, length) triples.
        """
        estimated_seeds = sum(
            2 * total_words // (window + 1) for _, window, _ in self._kinds
        )
        hash_filter = find_repeated_hashes(
            docs, self._hashes, estimated_seeds, staging_dir
        ).sieve
        seeds_df = map_batches(
            docs, lambda batches: self._seed(batches, hash_filter), _SEED_SCHEMA
        )
        seeds_df = materialize(
            _join_first_occurrence(materialize(seeds_df, staging_dir), staging_dir),
            staging_dir,
        )
        contexts_df = seeds_df.where(col("context_length") > 0).select(
            "doc_id",
            col("hash").alias("seed"),
            *(
                col(f"context_{name}").alias(name)
                for name in ("hash", "start", "length")
            ),
        )
        contexts_df = materialize(
            _join_first_occurrence(contexts_df, staging_dir, "left"), staging_dir
        )
        is_duplicate = (col("doc_id") > col("first.doc_id")).eqNullSafe(True)
        novel_df = contexts_df.where(~is_duplicate).selectExpr(
            "doc_id", "seed AS hash", "start", "length"
        )
        windows_df = _join_first_occurrence(
            self._windows_in(
                docs, _join_first_occurrence(novel_df, staging_dir), staging_dir
            ),
            staging_dir,
        )

        source_id = col("first.doc_id").alias("source_id")
        match = array("start", "first.start", "length").alias("match")
        match_dfs = [
            spans_df.where(is_duplicate).select("doc_id", source_id, match, "length")
            for spans_df in (seeds_df, contexts_df, windows_df)
        ]
        return (
            union_by_name(match_dfs)
            .groupBy("doc_id", "source_id")
            .agg(
                flatten(collect_list("match")).alias("matches"),
                F.sum("length").alias("sum"),
            )
            .where(col("sum") >= self._least_evidence)
            .drop("sum")
        )

    @property
    def _least_evidence(self) -> int:
        """Minimum matched words for a sparse candidate. Single seeds are left to the dense search."""
        return min(self.seed_words + 1, self.min_words)

    @property
    def _kinds(self) -> tuple[tuple[int, int, bool], ...]:
        """The ``(length, window, has_context)`` settings for short and long seeds."""
        long_seed_length = min(self.long_seed_words, self.min_words)
        return (
            (self.seed_words, self.seed_window, False),
            (long_seed_length, self.min_words - long_seed_length + 1, True),
        )

    def _hashes(self, batches: Batches) -> HashBatches:
        for batch in split_batches(batches, CACHED_BYTES):
            words = TokenizedTexts(batch["text"].to_pylist(), all_but_space())
            hasher = SpanHasher(words.hashes)
            for length, window, _ in self._kinds:
                hashes = hasher.windows(length)
                window_starts = words.followed_by(length + window - 2)
                yield hashes[_find_minimizers(hashes, window_starts, window)[0]], SEEKS

    def _seed(self, batches: Batches, hash_filter: HashFilter) -> Batches:
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"].to_pylist(), all_but_space())
            hasher = SpanHasher(words.hashes)
            for length, window, has_context in self._kinds:
                lookahead = length + window - 2
                window_starts = words.followed_by(lookahead)
                positions, first_windows = _find_minimizers(
                    hasher.windows(length), window_starts, window
                )
                seed = _hash_spans(words, hasher, positions, length)
                context_lengths = (
                    np.diff(first_windows, append=len(window_starts)) + lookahead
                )
                context = _hash_spans(
                    words, hasher, window_starts[first_windows], context_lengths
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].take(words.owners[positions])}
                    | seed
                    | {
                        f"context_{name}": values * has_context
                        for name, values in context.items()
                    }
                ).filter(hash_filter.passes(seed["hash"].view(np.uint64)))

    def _windows_in(
        self, docs: DataFrame, contexts_df: DataFrame, staging_dir: StoragePath
    ) -> DataFrame:
        """Hash every sliding window of ``min_words`` words within the contexts."""

        def hash_windows(batches: Batches) -> Batches:
            for batch in split_batches(batches):
                words = TokenizedTexts(batch["text"].to_pylist(), all_but_space())
                row_indices, _ = expand_ragged_indices(
                    batch["contexts"].value_lengths().to_numpy()
                )
                starts, lengths = map(np.asarray, batch["contexts"].flatten().flatten())
                context_indices, offsets = expand_ragged_indices(
                    lengths - self.min_words + 1
                )
                row_indices = row_indices[context_indices]
                starts = starts[context_indices] + offsets
                # Rows that share an id receive each other's contexts, which may be out of bounds.
                in_bounds = starts + self.min_words <= words.counts[row_indices]
                positions = (words.bounds[row_indices] + starts)[in_bounds]
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].take(row_indices[in_bounds])}
                    | _hash_spans(
                        words, SpanHasher(words.hashes), positions, self.min_words
                    )
                )

        contexts_agg = collect_list(struct("start", "length")).alias("contexts")
        doc_contexts_df = materialize(
            contexts_df.groupBy("doc_id").agg(contexts_agg), staging_dir
        )
        matched_df = lookup_join(
            docs, doc_contexts_df.select("doc_id"), ["doc_id"], "semi"
        )
        return materialize(
            map_batches(
                matched_df.join(doc_contexts_df, "doc_id"), hash_windows, _SPAN_SCHEMA
            ),
            staging_dir,
        )

    def _chain(self, batches: Batches, min_matched_words: int) -> Batches:
        """Chain the matches of each document pair and group chains that overlap in the source.

        Each group spans ``first`` to ``last`` in the source. Chains that consist only of near
        misses are dropped.
        """
        for batch in batches:
            pair_indices = []
            group_starts = []
            group_ends = []
            groups = []
            for pair_index, matches in enumerate(
                batch["matches"].to_numpy(zero_copy_only=False)
            ):
                matches = matches.reshape(-1, 3)
                near_misses = {
                    (start, source_start, -length)
                    for start, source_start, length in matches.tolist()
                    if length < 0
                }
                pair_chains = chains(
                    _prune_redundant_matches(np.abs(matches).tolist(), self.min_words)
                )
                pair_chains = (
                    chain for chain in pair_chains if not near_misses.issuperset(chain)
                )
                for chain in sorted(
                    pair_chains, key=lambda chain: chain[0].source_start
                ):
                    if sum(anchor.length for anchor in chain) < min_matched_words:
                        continue
                    if (
                        not pair_indices
                        or pair_indices[-1] != pair_index
                        or group_ends[-1] < chain[0].source_start
                    ):
                        pair_indices.append(pair_index)
                        group_starts.append(chain[0].source_start)
                        group_ends.append(0)
                        groups.append([])
                    group_ends[-1] = max(
                        group_ends[-1],
                        *(source_start + length for _, source_start, length in chain),
                    )
                    groups[-1].append([value for anchor in chain for value in anchor])
            ids = batch.select(["doc_id", "source_id"]).take(
                pa.array(pair_indices, pa.int64())
            )
            yield pa.record_batch(
                dict(zip(ids.column_names, ids.columns))
                | {
                    "first": pa.array(group_starts, pa.int32()),
                    "last": pa.array(group_ends, pa.int32()),
                    "chains": pa.array(groups, pa.list_(pa.list_(pa.int32()))),
                }
            )

    def _with_excerpts(
        self, docs: DataFrame, chains_df: DataFrame, staging_dir: StoragePath
    ) -> DataFrame:
        """Attach the surrounding source word hashes to chains and collect ``leads`` per ``doc_id``."""

        def hash_words(texts: pa.Array) -> pa.Array:
            words = TokenizedTexts(texts.to_pylist(), all_but_space())
            return binary_array(words.hashes.astype(np.uint32), words.bounds)

        source_counts_df = materialize(
            chains_df.groupBy("source_id").agg(count("*").alias("size")), staging_dir
        )
        sources_df = materialize(
            lookup_join(docs.toDF("source_id", "text"), source_counts_df, ["source_id"])
            .select(
                "source_id",
                "size",
                map_text("text", hash_words, "binary").alias("hashes"),
            )
            .distinct(),
            staging_dir,
        )
        margin = int(3 * self.min_words / self.min_similarity)
        excerpt_start = greatest(col("first") - margin, lit(0))
        excerpt_length = col("last") + margin - excerpt_start
        excerpt = substring(
            "hashes", _HASH_BYTES * excerpt_start + 1, _HASH_BYTES * excerpt_length
        )
        candidate = struct(
            "source_id",
            excerpt_start.alias("first"),
            "chains",
            excerpt.alias("excerpt"),
        )
        return (
            counted_join(chains_df, sources_df, "source_id")
            .groupBy("doc_id")
            .agg(sort_array(collect_list(candidate)).alias("leads"))
        )

    def _cut(self, batches: Batches, schema: pa.Schema, is_final: bool) -> Batches:
        for batch in split_batches(batches, CACHED_BYTES):
            rows = batch.drop_columns("leads").to_pylist()
            words = TokenizedTexts([row["text"] for row in rows], all_but_space())
            text_ranges = zip(words.origins, words.bounds, words.bounds[1:])
            for row, candidates, (text_offset, start, end) in zip(
                rows, batch["leads"], text_ranges
            ):
                row |= {"n_words": end - start, "n_removed_words": 0}
                if row["is_null"]:
                    row["text"] = None
                elif candidates.is_valid or row["passages"]:
                    word_offsets = (
                        words.starts[start:end] - text_offset,
                        words.ends[start:end] - text_offset,
                    )
                    hashes, candidates = (
                        words.hashes[start:end].astype(np.uint32),
                        candidates.as_py() or [],
                    )
                    row |= self._cut_text(
                        row | {"leads": candidates}, hashes, *word_offsets, is_final
                    )
                    if row["passages"] and not is_final:
                        excerpts = (candidate["excerpt"] for candidate in candidates)
                        row["copied"] = self._dense_seeds.copied(hashes, excerpts)
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _alignments(
        self,
        words: list[int],
        source: list[int],
        chain: list[Anchor],
        is_removed: np.ndarray,
        is_final: bool,
    ) -> Iterator[Alignment]:
        """Yield alignments along a chain and, in the final pass, around anchors not yet removed."""

        def align_around_anchors() -> Iterator[Alignment | None]:
            for anchor in chain:
                if not is_removed[anchor.start : anchor.start + anchor.length].all():
                    yield find_passage_around_anchor(
                        words, source, anchor, self.min_words, self.min_similarity
                    )

        # Most short chains from the dense search are near misses, so reject them early.
        is_short = chain[-1].start - chain[0].start < self.min_words
        if is_final and is_short and not any(align_around_anchors()):
            return
        yield from align_chain(words, source, chain, self.min_similarity)
        yield from find_exact_matches(words, source, chain, self.min_words)
        if is_final:
            yield from filter(None, align_around_anchors())

    def _at_stake(self, hashes: np.ndarray, candidate: dict) -> np.ndarray | None:
        """Return the word positions that a candidate could remove, or None if it has too few
        chains to justify prefiltering.
        """
        if len(hashes) > _SCREENED_WORDS * len(candidate["chains"]):
            return None
        source = np.frombuffer(candidate["excerpt"], np.uint32)
        return find_alignable_positions(
            hashes, source, self.min_words, self.min_similarity
        )

    def _cut_text(
        self,
        row: dict,
        hashes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        is_final: bool,
    ) -> dict:
        """Compute the output fields for one row from its word hashes and offsets."""
        text, passages = row["text"], row["passages"]
        words = hashes.tolist()
        is_removed = np.zeros(len(hashes), bool)
        for passage in passages:
            is_removed[
                slice(*np.searchsorted(starts, [passage["start"], passage["end"]]))
            ] = True
        # Process the longest chains first so that most of the others can be skipped.
        candidate_chains = [
            (candidate, flat_chain)
            for candidate in row["leads"]
            for flat_chain in candidate["chains"]
        ]
        for candidate, flat_chain in sorted(
            candidate_chains, key=lambda pair: pair[1][1] - sum(pair[1][-2:])
        ):
            triples = zip(*(flat_chain[field::3] for field in range(3)))
            chain = [
                Anchor(start, source_start - candidate["first"], length)
                for start, source_start, length in triples
            ]
            chain_start = chain[0].start
            chain_end = max(start + length for start, _, length in chain)
            if is_removed[
                max(chain_start - self.min_words, 0) : chain_end + self.min_words
            ].all():
                continue
            if "at_stake" not in candidate:
                candidate["at_stake"] = (
                    self._at_stake(hashes, candidate) if is_final else None
                )
            if (
                candidate["at_stake"] is not None
                and is_removed[candidate["at_stake"]].all()
            ):
                continue
            source = memoryview(candidate["excerpt"]).cast("I").tolist()
            for match in self._alignments(words, source, chain, is_removed, is_final):
                span = slice(match.start, match.end)
                if (
                    match.end - match.start >= self.min_words
                    and not is_removed[span].all()
                ):
                    is_removed[span] = True
                    passages.append(
                        {
                            "start": starts[match.start],
                            "end": ends[match.end - 1],
                            "words": match.end - match.start,
                            "source_id": candidate["source_id"],
                            "source_word": candidate["first"] + match.source_start,
                            "similarity": match.similarity,
                        }
                    )
        # Removing a word also removes its trailing whitespace.
        transitions = np.flatnonzero(
            np.diff(is_removed & is_final, prepend=False, append=False)
        )
        boundaries = [0, *np.append(starts, len(text))[transitions].tolist(), len(text)]
        return {
            "n_removed_words": int(is_removed.sum()),
            "passages": sorted(
                passages, key=lambda passage: (passage["start"], passage["end"])
            ),
            "text": "".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            ),
        }


def _filter_searchable_docs(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``doc_id`` and coerce their text to valid UTF-8."""
    return df.where(col("doc_id").isNotNull()).withColumn("text", to_valid_utf8())


def _join_candidates(df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Join rows to their materialized candidates, semi-joining first to shuffle only matching rows."""
    return lookup_join(df, candidates_df.select("doc_id"), ["doc_id"], "semi").join(
        candidates_df, "doc_id"
    )


def _exclude_docs(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return lookup_join(df, excluded_df.select("doc_id"), ["doc_id"], "anti")


def _join_first_occurrence(
    spans_df: DataFrame, staging_dir: StoragePath, how: str = "inner"
) -> DataFrame:
    """Join spans to the ``first`` occurrence of each ``hash`` shared by multiple documents."""
    first_occurrences_df = spans_df.groupBy("hash").agg(
        F.min(struct("doc_id", "start")).alias("first"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("size"),
    )
    shared_df = first_occurrences_df.where(col("last_id") > col("first.doc_id")).drop(
        "last_id"
    )
    return counted_join(
        spans_df, materialize(shared_df, staging_dir), "hash", how
    ).drop("size")


def _hash_spans(
    words: TokenizedTexts,
    hasher: SpanHasher,
    positions: np.ndarray,
    lengths: np.ndarray | int,
) -> dict[str, np.ndarray]:
    """Return the ``hash``, text-relative ``start`` and ``length`` of the span at each position."""
    return {
        "hash": hasher(positions, positions + lengths).view(np.int64),
        "start": (positions - words.bounds[words.owners[positions]]).astype(np.int32),
        "length": np.full(len(positions), lengths, np.int32),
    }


def _find_minimizers(
    hashes: np.ndarray, window_starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct positions of the minimum hash in each sliding window, and for each
    position the index into ``window_starts`` of the first consecutive window that selected it.
    """
    rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window:
        shift = min(covered, window - covered)
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
        covered += shift
    positions = rolling_min[window_starts].astype(np.uint32).astype(np.int64)
    # In a run of one repeated word every position is a minimizer; keep one per window length.
    is_new = np.ones(len(positions), bool)
    is_new[1:] = (np.diff(hashes[positions]) != 0) | (np.diff(positions // window) != 0)
    is_new[1:] |= np.diff(window_starts) > 1
    return positions[is_new], np.flatnonzero(is_new)


def _prune_redundant_matches(
    matches: list[list[int]], window_words: int
) -> list[list[int]]:
    """Drop redundant matches from runs of consecutive windows while covering the same words."""
    starts = {start for start, _, length in matches if length == window_words}
    redundant_starts = {
        start
        for start in starts
        if start % window_words and start - 1 in starts and start + 1 in starts
    }
    return [
        match
        for match in matches
        if match[2] != window_words or match[0] not in redundant_starts
    ]

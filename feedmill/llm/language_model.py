"""Score whole documents with a GRU language model trained on the corpus itself.

A text is tokenized into words, with A-Z lower-cased, followed by one end token. The vocabulary is open and unpruned:

    P(token | history) = P(class | state) * P(unit | class, state) * (token count + 1) / unit mass

The most frequent tokens each get a dedicated unit; all other tokens are bucketed into units by suffix. A unit's mass
is the sum of count + 1 over its tokens, plus one for an unseen word with that suffix, so the probabilities sum to 1.

Only the network and a bounded head of the vocabulary are broadcast. The full counts stay in a DataFrame, which rare
tokens are joined to. The head covers all frequent tokens, so that join has no hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    log10,
    pmod,
    right,
    xxhash64,
    zeroifnull,
)

from feedmill.llm import arrays, texts
from feedmill.llm.gru import Network, NetworkShape, Trainer
from feedmill.operators import keyed
from feedmill.session import ship_package
from feedmill.sources.scratch import Scratch, eager_checkpoint, stored

# Words are never empty, so this sentinel cannot collide with one.
END_TOKEN = ""

_SUFFIX_LENGTH = 3
_BLOCK_BYTES = 32 << 20
_FREQUENCY_BAND = "floor(16 * log2(count))"
_PARTIAL_SCORE_TYPE = "struct<n_tokens bigint, n_head bigint, head_log double, unit_log double, rare array<string>>"


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps tokens to unit ids. ``numbers`` holds the ids for ``words``, then ``endings``, then the fallback unit."""

    words: pa.Array
    endings: pa.Array
    numbers: np.ndarray
    masses: np.ndarray

    def of(self, tokens: pa.Array) -> np.ndarray:
        suffix_indices = pc.index_in(
            pc.utf8_slice_codeunits(tokens, -_SUFFIX_LENGTH), self.endings
        )
        bucket_indices = pc.add(
            suffix_indices.fill_null(len(self.endings)), len(self.words)
        )
        return self.numbers[
            pc.coalesce(pc.index_in(tokens, self.words), bucket_indices).to_numpy()
        ]


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` has ``token, count`` for all ``n_tokens`` training tokens; ``head`` holds its most frequent rows."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    head: pa.Table
    units: UnitVocabulary
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` for every row, including duplicates and null ids.

        ``score`` is the model's log10 probability of the full, untruncated text, and ``base_score`` is the same under
        a unigram model with add-one smoothing. Null or empty text is scored as just the end token. Other columns are
        ignored, and empty input returns no rows.
        """
        model = docs.sparkSession.sparkContext.broadcast(
            (self.head, self.units, self.network)
        )
        partial = texts.apply_text_udf(
            lambda batch: _compute_partial_scores(batch, *model.value),
            _PARTIAL_SCORE_TYPE,
            size=_BLOCK_BYTES,
        )
        with Scratch(docs.sparkSession) as scratch:
            scored = docs.select("doc_id", partial.alias("partial"))
            scored = scratch.keep(
                scored.selectExpr(
                    "doc_id", "partial.*", "monotonically_increasing_id() AS row"
                )
            )
            rare_scores = (
                keyed.force_sort_merge_join(
                    scored.selectExpr("row", "explode(rare) AS token")
                )
                .join(self.counts, "token")
                .groupBy("row")
                .agg(
                    F.count("*").alias("n_rare"),
                    expr("sum(log10(count + 1)) AS rare_log"),
                )
            )
            log_count_sum = col("head_log") + zeroifnull("rare_log")
            log_normalizer = log10(lit(self.n_tokens + self.n_distinct + 1))
            return eager_checkpoint(
                scored.join(rare_scores, "row", "left").select(
                    "doc_id",
                    "n_tokens",
                    (col("n_head") + zeroifnull("n_rare")).alias("n_known"),
                    (log_count_sum - col("n_tokens") * log_normalizer).alias(
                        "base_score"
                    ),
                    (log_count_sum + col("unit_log")).alias("score"),
                )
            )


def fit(
    docs: DataFrame,
    *,
    shape: NetworkShape = NetworkShape(),
    window: int = 16,
    learning_rate: float = 0.02,
    merges: int = 4,
    head_size: int = 1 << 19,
    seed: int = 0,
) -> LanguageModel:
    """Count every token in ``docs``, then train for one epoch in windows of ``window`` steps.

    Documents are hashed into ``merges`` shards. For each shard in turn, every task trains a replica of the network on
    its partition, and the replicas are averaged, weighted by token count. The weights therefore depend on the
    partitioning, but the counts do not. ``head_size`` caps the number of broadcast tokens. With no documents, every
    token has probability 1.
    """
    ship_package(docs.sparkSession)
    corpus = docs.select(
        texts.sanitize_text("text").alias("text"),
        pmod(xxhash64("doc_id"), merges).alias("share"),
    )
    partial_counts = corpus.select("text").mapInArrow(
        _count_tokens, "token string, count bigint"
    )
    counts = stored(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))

    histogram = (
        counts.groupBy(expr(f"{_FREQUENCY_BAND} AS band"))
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    bands, distinct_counts, occurrences = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
    )
    max_excluded_band = bands[np.cumsum(distinct_counts) > head_size].max(initial=-1)
    head = counts.filter(f"{_FREQUENCY_BAND} > {max_excluded_band}").toArrow()
    n_tokens = int(occurrences.sum())
    n_distinct = int(distinct_counts.sum())

    vocab = _build_unit_vocabulary(counts, head, n_tokens + n_distinct, shape.units)
    network = Network.initial(
        shape, int(vocab.of(pa.array([END_TOKEN]))[0]), vocab.masses, seed
    )
    for shard_id in range(merges):
        shard = corpus.filter(col("share") == shard_id).select("text")
        network = _train_and_average(
            shard, vocab, network, learning_rate * (1 - shard_id / merges), window
        )
    return LanguageModel(counts, n_tokens, n_distinct, head, vocab, network)


def _tokenize(batch: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary (end token last), the dictionary-encoded tokens, and the per-text offsets."""
    words, word_counts = [], []
    for chunk in texts.chunk_texts(batch):
        chunk_words = texts.split(pc.ascii_lower(batch[chunk]))
        words.append(chunk_words.strings())
        word_counts.append(chunk_words.counts())
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    word_counts = np.concatenate(word_counts)
    codes = np.insert(
        encoded.indices.to_numpy(), np.cumsum(word_counts), len(encoded.dictionary)
    )
    return (
        pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])]),
        codes,
        arrays.sizes_to_offsets(word_counts + 1),
    )


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block in texts.chunk_texts(batch["text"], _BLOCK_BYTES):
            yield _tokenize(batch["text"][block])


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens, codes, _ in _tokenize_blocks(batches):
        yield pa.record_batch({"token": tokens, "count": np.bincount(codes)})


def _build_unit_vocabulary(
    counts: DataFrame, head: pa.Table, total_mass: int, n_units: int
) -> UnitVocabulary:
    """Assign half the units to the most frequent tokens and the rest to the top suffixes of the remaining tokens."""
    is_end = pc.equal(head["token"], END_TOKEN)
    ranked_words = head.filter(pc.invert(is_end)).sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    top_tokens = pa.concat_tables([head.filter(is_end), ranked_words])[
        : n_units // 2
    ].to_pydict()
    suffixes = (
        counts.filter(~col("token").isin(top_tokens["token"]))
        .groupBy(right("token", lit(_SUFFIX_LENGTH)).alias("ending"))
        .agg(expr("sum(count + 1) AS mass"))
        .orderBy(desc("mass"), "ending")
        .take(n_units - len(top_tokens["token"]) - 1)
    )
    masses = np.array(
        [
            *(count + 1 for count in top_tokens["count"]),
            *(row.mass for row in suffixes),
            0,
        ],
        np.float64,
    )
    masses[-1] = total_mass - masses.sum()
    masses[len(top_tokens["token"]) :] += 1
    # Assign ids by descending mass so that units of similar frequency share a class.
    mass_order = np.argsort(-masses, kind="stable")
    return UnitVocabulary(
        pa.array(top_tokens["token"], pa.string()),
        pa.array([row.ending for row in suffixes], pa.string()),
        np.argsort(mass_order).astype(np.min_scalar_type(n_units)),
        np.pad(masses[mass_order], (0, n_units - len(masses))),
    )


def _train_and_average(
    corpus: DataFrame,
    vocab: UnitVocabulary,
    network: Network,
    learning_rate: float,
    window: int,
) -> Network:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, learning_rate, window)
        n_tokens = 0
        for tokens, codes, _ in _tokenize_blocks(batches):
            trainer.learn(vocab.of(tokens)[codes])
            n_tokens += len(codes)
        if n_tokens:
            indices = np.arange(len(network.values))
            columns = {
                "place": indices,
                "value": trainer.network.values,
                "seen": np.full_like(indices, n_tokens),
            }
            yield pa.record_batch(columns)

    replicas = corpus.mapInArrow(
        train_partition, "place bigint, value float, seen bigint"
    )
    averaged = (
        replicas.groupBy("place")
        .agg(expr("sum(double(value) * seen) / sum(seen) AS value"))
        .toArrow()
    )
    weights = network.values.copy()
    weights[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return Network(network.shape, network.end, weights)


def _compute_partial_scores(
    batch: pa.Array, head: pa.Table, vocab: UnitVocabulary, network: Network
) -> pa.StructArray:
    """Compute each text's score components, except the count terms for ``rare`` tokens (those outside the head)."""
    tokens, codes, offsets = _tokenize(batch)
    head_counts = np.zeros(len(tokens) + 1)
    head_counts[
        pc.index_in(head["token"], tokens).fill_null(len(tokens)).to_numpy()
    ] = head["count"].to_numpy()
    unit_ids = vocab.of(tokens)[codes]
    rare_indices = np.flatnonzero((head_counts == 0)[codes])
    rare_offsets = np.searchsorted(rare_indices, offsets)
    log_masses = np.add.reduceat(
        np.log10(np.maximum(vocab.masses, 1))[unit_ids], offsets[:-1]
    )
    columns = {
        "n_tokens": np.diff(offsets),
        "n_head": np.diff(offsets - rare_offsets),
        "head_log": np.add.reduceat(np.log10(head_counts + 1)[codes], offsets[:-1]),
        "unit_log": network.log_likelihoods(unit_ids, offsets) / np.log(10)
        - log_masses,
        "rare": arrays.to_list_array(tokens.take(codes[rare_indices]), rare_offsets),
    }
    return pa.record_batch(columns).to_struct_array()

"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) using a window network.

Each word is masked in turn and predicted from its left and right context:

    P(word | context) = P(class | context) * P(token | class, context) * count(word) / count(token)

The network computes the first two factors as a hierarchical softmax. The most frequent words each
have their own class, and the rest are grouped by word shape. Every word in the lexicon has its own
token, so its last factor is 1. Out-of-vocabulary (OOV) words are hashed to bucket tokens, and words
in the same bucket split its probability in proportion to their exact counts. A document's score is
the sum of its words' log probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    length,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from ringtally.llm.batches import limit_arrow_batch_size, map_texts, slice_batches
from ringtally.llm.columns import sanitize_text
from ringtally.llm.staging import materialize, workspace
from ringtally.llm.token_tree import TokenTree, assign_table_rows
from ringtally.llm.window_network import WindowNetwork
from ringtally.llm.word_spans import WordSpans

_NUM_WORD_SHAPES = 32
_NUM_SINGLETON_CLASSES = 32
_BUCKETS_PER_SHAPE = 1 << 14
# Embedding index for context positions before the start or after the end of a document.
_PADDING_INDEX = 0
_AVERAGING_BLOCK_SIZE = 1 << 15
_SLICES_PER_PARTIAL_COUNT = 8


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary broadcast to every task. Token IDs list known words first, then OOV buckets.

    ``tables`` holds the sorted word hashes, the token of each bucket, each token's count and
    embedding index, and a lookup from the low bits of a hash to the most frequent matching word.
    """

    tables: Broadcast

    def tokens(self, words: WordSpans, hashes: np.ndarray) -> np.ndarray:
        """Return each word's token. An unseen word in an empty bucket uses the last nonempty one before it."""
        vocab_hashes, bucket_tokens, _, _, low_bits_lookup = self.tables.value
        tokens = low_bits_lookup.take(hashes & len(low_bits_lookup) - 1)
        if len(vocab_hashes):
            misses = (vocab_hashes.take(tokens) != hashes).nonzero()[0]
            # Sort the search keys for better cache locality.
            misses = misses[hashes[misses].argsort()]
            tokens[misses] = positions = vocab_hashes.searchsorted(hashes[misses])
            misses = misses[vocab_hashes.take(positions, mode="clip") != hashes[misses]]
        else:
            misses = np.arange(len(hashes))
        misses.sort()
        buckets = (
            _compute_word_shapes(words.take(misses)) * _BUCKETS_PER_SHAPE
            + hashes[misses] % _BUCKETS_PER_SHAPE
        )
        tokens[misses] = bucket_tokens.take(buckets)
        return tokens

    def is_bucket(self, tokens: np.ndarray) -> np.ndarray:
        """Return whether each token is an OOV hash bucket."""
        return tokens >= len(self.tables.value[0])

    @property
    def counts(self) -> np.ndarray:
        """The occurrence count of each token."""
        return self.tables.value[2]

    @property
    def inputs(self) -> np.ndarray:
        """The embedding row index of each token."""
        return self.tables.value[3]


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model. ``rare_counts`` holds the counts of the OOV words."""

    network: WindowNetwork
    radius: int
    lexicon: Lexicon
    rare_counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    radius: int = 2,
    width: int = 16,
    hidden: int = 32,
    rounds_per_epoch: int = 3,
    epochs: int = 1,
    rate: float = 0.01,
    lexicon_words: int = 500_000,
    seed: int = 0,
    vectors: int = 1 << 17,
) -> MaskedModel:
    """Count and train on every word of ``text``, with ``radius`` words of context on each side.

    Each epoch splits the documents into ``rounds_per_epoch`` shards. For each shard, every task
    trains a replica of the network on its partition, and Spark averages each weight over the
    replicas that updated it, weighted by word count. The result therefore depends on partitioning.

    Two settings bound task memory. The lexicon holds at most ``lexicon_words`` words; the rest are
    hashed, and their counts are joined in at scoring time. The embedding and softmax tables each
    have at most ``vectors`` rows, which rarer tokens share if the vocabulary is larger.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(sanitize_text("text").alias("text"))
    counts = materialize(_count_words(texts), "word-counts")
    min_count = _find_min_count(counts, lexicon_words)
    lexicon, tree = _build_lexicon_and_tree(counts, min_count, vectors)
    num_embeddings = lexicon.inputs.max() + 1
    unigram_probs = lexicon.counts / lexicon.counts.sum()
    network = WindowNetwork.initial(
        num_embeddings, 2 * radius, width, hidden, unigram_probs, seed, tree
    )
    model = MaskedModel(
        network, radius, lexicon, counts.filter(col("count") < min_count)
    )
    for step in range(epochs * rounds_per_epoch):
        shard = docs.filter(
            pmod(xxhash64("text"), lit(rounds_per_epoch)) == step % rounds_per_epoch
        )
        model = _train_and_average(model, shard, rate / (1 + step) ** 0.5, seed + step)
    return model


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per row.

    Every word of ``text`` is scored; lower perplexity means more typical text. Words unseen in
    training are given a count of 1. A null or empty text has a log-likelihood of 0 and a null
    perplexity. Duplicate rows get identical scores.
    """
    network_bc = _broadcast_network(docs.sparkSession, model.network)
    radius = model.radius
    lexicon = model.lexicon

    def score_batch(texts: pa.Array) -> list:
        words = WordSpans.of(texts)
        tokens = lexicon.tokens(words, hashes := words.hashes())
        contexts = _build_context_windows(words, lexicon.inputs.take(tokens), radius)
        scores = _network_from_broadcast(network_bc).log_probs(contexts, tokens)
        oov_indices = lexicon.is_bucket(tokens).nonzero()[0]
        scores[oov_indices] -= np.log(lexicon.counts[tokens[oov_indices]])
        doc_scores = [
            scores[start:end].sum() for start, end in pairwise(words.offsets.tolist())
        ]
        oov_hashes = pa.ListArray.from_arrays(
            oov_indices.searchsorted(words.offsets), hashes[oov_indices]
        )
        return [np.diff(words.offsets), doc_scores, oov_hashes]

    scored = map_texts(
        docs, ["doc_id"], score_batch, "n_words long, partial double, rare array<long>"
    )
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "partial-scores"
    )
    # Words with a count of 1 can be skipped, since log(1) = 0.
    oov_scores = scored.select("row", explode("rare").alias("word"))
    oov_scores = oov_scores.join(model.rare_counts.filter("count > 1"), "word")
    oov_scores = oov_scores.groupBy("row").agg(F.sum(ln("count")).alias("rest"))
    log_likelihood = col("partial") + coalesce("rest", lit(0.0))
    return scored.join(oov_scores, "row", "left").select(
        "doc_id",
        "n_words",
        log_likelihood.alias("pseudo_log_likelihood"),
        exp(-try_divide(log_likelihood, "n_words")).alias("pseudo_perplexity"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` and ``shape`` of each ``word``, identified by its 64-bit hash."""

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words = WordSpans.of(batch["text"])
        encoded = pa.array(words.hashes()).dictionary_encode()
        hashes = encoded.dictionary
        codes = encoded.indices.to_numpy()
        example_indices = np.empty(len(hashes), np.intp)
        example_indices[codes] = np.arange(len(codes))
        columns = (
            hashes,
            _compute_word_shapes(words.take(example_indices)),
            np.bincount(codes),
        )
        return pa.table(list(columns), names=["word", "shape", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_counts in batched(
            map(count_batch, slice_batches(batches)), _SLICES_PER_PARTIAL_COUNT
        ):
            grouped = pa.concat_tables(batch_counts).group_by(
                ["word", "shape"], use_threads=False
            )
            yield from grouped.aggregate([("count", "sum")]).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, "word long, shape long, count_sum long"
    )
    return partial_counts.groupBy("word", "shape").agg(
        F.sum("count_sum").alias("count")
    )


def _find_min_count(counts: DataFrame, capacity: int) -> int:
    """Return the smallest power-of-two count threshold that keeps at most ``capacity`` words."""
    bit_length = length(F.bin("count")).alias("octave")
    for num_bits, num_words in (
        counts.groupBy(bit_length).count().orderBy(desc("octave")).collect()
    ):
        capacity -= num_words
        if capacity < 0:
            return 2**num_bits
    return 1


def _build_lexicon_and_tree(
    counts: DataFrame, min_count: int, vectors: int
) -> tuple[Lexicon, TokenTree]:
    vocab = counts.filter(col("count") >= min_count).toArrow().sort_by("word")
    hashes, shapes, word_counts = (
        vocab[name].to_numpy() for name in ("word", "shape", "count")
    )
    bucket = col("shape") * _BUCKETS_PER_SHAPE + pmod("word", lit(_BUCKETS_PER_SHAPE))
    oov_counts = (
        counts.filter(col("count") < min_count).groupBy(bucket).sum("count").toArrow()
    )
    bucket_counts = np.zeros(_NUM_WORD_SHAPES * _BUCKETS_PER_SHAPE, np.int64)
    bucket_counts[oov_counts[0].to_numpy()] = oov_counts[1].to_numpy()
    # Every shape needs a fallback token for words unseen in training.
    bucket_counts[::_BUCKETS_PER_SHAPE] += 1
    nonempty_buckets = np.flatnonzero(bucket_counts)
    token_counts = np.append(word_counts, bucket_counts[nonempty_buckets])
    classes = np.append(shapes, nonempty_buckets // _BUCKETS_PER_SHAPE)
    most_frequent = np.argsort(-word_counts, kind="stable")[:_NUM_SINGLETON_CLASSES]
    classes[most_frequent] = _NUM_WORD_SHAPES + np.arange(len(most_frequent))
    input_ids = _PADDING_INDEX + 1 + assign_table_rows(token_counts, vectors)
    bucket_tokens = (len(hashes) + np.cumsum(bucket_counts > 0) - 1).astype(np.int32)
    low_bits_lookup = np.zeros(2 << len(hashes).bit_length(), np.int32)
    count_order = np.argsort(word_counts)
    low_bits_lookup[hashes[count_order] & len(low_bits_lookup) - 1] = count_order
    tables = hashes, bucket_tokens, token_counts, input_ids, low_bits_lookup
    lexicon = Lexicon(counts.sparkSession.sparkContext.broadcast(tables))
    return lexicon, TokenTree.of(token_counts, classes, vectors)


def _broadcast_network(spark: SparkSession, network: WindowNetwork) -> Broadcast:
    """Broadcast the network as plain arrays, so executors can load it without this package."""
    return spark.sparkContext.broadcast(
        (network.shapes, network.weights, vars(network.tree))
    )


def _network_from_broadcast(network_bc: Broadcast) -> WindowNetwork:
    shapes, weights, tree = network_bc.value
    return WindowNetwork(shapes, weights, TokenTree(**tree))


def _train_and_average(
    model: MaskedModel, docs: DataFrame, rate: float, seed: int
) -> MaskedModel:
    network_bc = _broadcast_network(docs.sparkSession, model.network)
    radius = model.radius
    lexicon = model.lexicon

    def build_examples(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans.of(batch["text"])
        tokens = lexicon.tokens(words, words.hashes())
        return (
            _build_context_windows(words, lexicon.inputs.take(tokens), radius),
            tokens,
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = _network_from_broadcast(network_bc)
        replica, num_examples = network.trained(
            map(build_examples, slice_batches(batches)), rate, seed
        )
        for offset in range(0, len(replica.weights), _AVERAGING_BLOCK_SIZE):
            block = slice(offset, offset + _AVERAGING_BLOCK_SIZE)
            if (delta := replica.weights[block] - network.weights[block]).any():
                yield pa.RecordBatch.from_pylist(
                    [dict(at=offset, change=delta.tobytes(), seen=num_examples)]
                )

    texts = docs.select(sanitize_text("text").alias("text"))
    deltas_by_block = texts.mapInArrow(
        train_partition, "at long, change binary, seen long"
    ).groupBy("at")
    weights = model.network.weights.copy()
    # Materializing the means frees the shuffle files, which hold a copy of every task's weights.
    with workspace(docs.sparkSession, "mean-changes") as materialize_temp:
        mean_deltas = materialize_temp(
            deltas_by_block.applyInArrow(
                _average_weight_deltas, "at long, change binary"
            )
        )
        for offset, delta in mean_deltas.toLocalIterator():
            weights[offset : offset + _AVERAGING_BLOCK_SIZE] += np.frombuffer(
                delta, np.float32
            )
    network_bc.destroy()
    return replace(model, network=replace(model.network, weights=weights))


def _average_weight_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average the deltas for one block of weights, weighted by each task's number of examples.

    Zero deltas are excluded, so tasks that never saw a word do not dilute its update.
    """
    weighted_sums = example_counts = 0
    for batch in batches:
        for row in batch.to_pylist():
            delta = np.frombuffer(row["change"], np.float32).astype(float)
            weighted_sums += row["seen"] * delta
            example_counts += row["seen"] * (delta != 0)
    mean = (weighted_sums / np.maximum(example_counts, 1)).astype(np.float32)
    yield pa.RecordBatch.from_pylist([dict(at=row["at"], change=mean.tobytes())])


def _build_context_windows(
    words: WordSpans, input_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Return the ``input_ids`` of each word's neighbours, padded at document boundaries."""
    contexts = np.empty((len(input_ids), 2 * radius), np.int32)
    for distance in range(1, radius + 1):
        left = contexts[:, radius - distance]
        right = contexts[:, radius + distance - 1]
        left[distance:], right[:-distance] = input_ids[:-distance], input_ids[distance:]
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    for offset in range(radius):
        in_bounds = ends - starts > offset
        contexts[starts[in_bounds] + offset, : radius - offset] = _PADDING_INDEX
        contexts[ends[in_bounds] - 1 - offset, radius + offset :] = _PADDING_INDEX
    return contexts


def _compute_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's shape in five bits: capitalised, long, non-ASCII, and two for its ending."""
    last_char = pc.utf8_slice_codeunits(words, -1)
    ends_sentence, ends_clause = (
        pc.is_in(last_char, pa.array(list(marks), last_char.type))
        for marks in (".!?", ",;:")
    )
    has_other_ending = pc.invert(
        pc.or_(pc.or_(ends_sentence, ends_clause), pc.utf8_is_alpha(last_char))
    )
    flags = (
        pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1)),
        pc.greater(pc.utf8_length(words), 5),
        pc.invert(pc.string_is_ascii(words)),
        pc.or_(ends_sentence, has_other_ending),
        pc.or_(ends_clause, has_other_ending),
    )
    return sum(
        flag.cast(pa.int64()).to_numpy() << bit for bit, flag in enumerate(flags)
    )

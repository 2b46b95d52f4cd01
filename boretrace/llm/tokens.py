"""Tokenize text and store the token ids in range-coded files.

A token store is a directory with data files under ``ids`` and a Parquet manifest, ``blocks``, that
lists their blocks in order. Readers follow the manifest, so orphan files from failed tasks are
ignored. A block holds whole documents and is decoded independently. All integers are little-endian:

    header     "BTID", then as uint32: document count, id count, max id + 1, CRC-32 of uint32 ids
    documents  each document's doc_id as int64, then each document's token count as uint32
    payload    each lane's word count as uint32, then the lanes' encoded words as uint32
    trailer    CRC-32 of all of the above

The ids of a block are split into equal-length *lanes*. Each lane has its own range coder, and all
lanes advance in lockstep under one shared model, which lets NumPy encode thousands of ids per step.
"""

import math
import os
import re
import string
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boretrace.llm.bounds import split_batches_by_bytes
from boretrace.sources.storage import new_shared_dir, qualify_path, resolve_filesystem

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TEXT_BYTES_AT_ONCE = 6 << 20
CACHE_BYTES = 24 << 20

# Latin-1 letters.
PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# Matches special tokens such as <|endoftext|>, which never occur in a plain word or span a space.
SPECIAL_TOKEN_PATTERN = r"[<\[][!-~]*[A-Za-z0-9][!-~]*"

MAGIC = b"BTID"
HEADER_FORMAT = "<4sIIII"
MAX_LANES = 4096
MIN_IDS_PER_LANE = 512
# Lanes are far apart in memory, so their ids are copied one cache line at a time.
STEPS_PER_BATCH = 16

# Probabilities are fixed-point integers with denominator 2 ** (FREQUENCY_BITS + WEIGHT_BITS).
FREQUENCY_BITS = 20
WEIGHT_BITS = 8
PAIR_SLOTS = 1 << 18
REFRESH_STEPS = 128

# Maps non-null texts to a flat array of token ids and the token count of each text.
TextEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    output_dir = output_dir or new_shared_dir(spark, "token-files")
    write_token_store(documents, output_dir, end_id=2, tokenizer_file=tokenizer_file)
    return read_token_store(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def make_text_encoder(
    spark: SparkSession, tokenizer_file: str | None, end_id: int
) -> TextEncoder:
    """Build an executor-side function that tokenizes texts and appends ``end_id`` to each.

    ``tokenizer_file`` is in the ``tokenizers`` format and defaults to ``word_bpe_49k.json`` under
    ``TOKENIZER_DIR``. Executors do not need a copy of it. No special tokens are added.

    If a probe text shows that the tokenizer encodes words independently, each Python worker keeps
    a bounded per-word cache and tokenizes only the misses, which is several times faster.
    Otherwise whole texts are encoded. The cache is also disabled if any added token does not match
    ``SPECIAL_TOKEN_PATTERN``, because plain words bypass added-token matching.
    """
    tokenizer = Tokenizer.from_file(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = pa.array(
        [f" It's  a\tb,\n\nc \r\n12 .\vd\fe?! {PLAIN_LETTERS}{string.punctuation} "]
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    use_word_cache = all(
        re.fullmatch(SPECIAL_TOKEN_PATTERN, token) for token in added_tokens
    ) and (_WordCache(tokenizer).ids_of_texts(probe) == _encode_texts(tokenizer, probe))
    # Workers reuse broadcast values across tasks, so a cache stored in this dict persists too.
    broadcast_state = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state = broadcast_state.value
        if use_word_cache:
            if "cache" not in state:
                state["cache"] = _WordCache(state["tokenizer"])
            packed_ids = state["cache"].ids_of_texts(texts)
        else:
            packed_ids = _encode_texts(state["tokenizer"], texts)
        ids_with_eos = pc.binary_join_element_wise(
            packed_ids, struct.pack("<I", end_id), b""
        )
        lengths = pc.binary_length(ids_with_eos).to_numpy() // 4
        return np.frombuffer(ids_with_eos.buffers()[2], "<u4", lengths.sum()), lengths

    return encode


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Run the full tokenizer pipeline and return each text's ids as packed uint32."""
    packed_ids = []
    for start in range(0, len(texts), 256):
        batch = texts[start : start + 256].to_pylist()
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        packed_ids += [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]
    return pa.array(packed_ids, pa.binary())


class _WordCache:
    """Word-by-word text encoder backed by an LRU cache of token ids."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())
        # Translation table from each plain letter to its normalized, pre-tokenized form.
        self.symbols = {ord(" "): " "}
        for letter in PLAIN_LETTERS:
            norm = (
                tokenizer.normalizer.normalize_str(letter)
                if tokenizer.normalizer
                else letter
            )
            if tokenizer.pre_tokenizer:
                norm = "".join(
                    part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(norm)
                )
            self.symbols[ord(letter)] = norm

    def ids_of_texts(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as packed uint32."""
        word_lists = pc.ascii_split_whitespace(texts)
        offsets = word_lists.offsets
        words = word_lists.flatten().dictionary_encode()
        del word_lists
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Look up distinct words, encode the cache misses, and mark all as most recently used."""
        matches = pc.index_in(self.words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self.words) + np.arange(len(misses))
        # Release the memory Arrow retains from its hash tables; the tokenizer cannot reuse it.
        pa.default_memory_pool().release_unused()
        ids = pa.concat_arrays(
            [self.ids, self._ids_of_new_words(words.take(misses))]
        ).take(indices)

        pa.default_memory_pool().release_unused()
        is_unused = matches.is_null()
        self.words = pa.concat_arrays([words, self.words.filter(is_unused)])
        self.ids = pa.concat_arrays([ids, self.ids.filter(is_unused)])
        while self.words.nbytes + self.ids.nbytes > CACHE_BYTES:
            num_retained = len(self.words) * 9 // 10
            self.words, self.ids = self.words[:num_retained], self.ids[:num_retained]
        return ids

    def _ids_of_new_words(self, words: pa.Array) -> pa.Array:
        """Encode uncached words. Plain-letter stems skip the normalizer and pre-tokenizer."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        is_plain = pc.equal(pc.utf8_ltrim(stems, PLAIN_LETTERS), "")
        stems = pc.if_else(is_plain, stems, "").dictionary_encode()
        tails = pc.if_else(
            is_plain, pc.utf8_ltrim(words, PLAIN_LETTERS), words
        ).dictionary_encode()

        counts, ids = array("i", [0]), array("I")
        for start in range(0, len(stems.dictionary), 256):
            batch = " ".join(
                stems.dictionary[start : start + 256].to_numpy(zero_copy_only=False)
            )
            normalized_stems = batch.translate(self.symbols).split(" ")
            token_lists = list(map(self.tokenizer.model.tokenize, normalized_stems))
            counts.extend(map(len, token_lists))
            ids.fromlist([token.id for tokens in token_lists for token in tokens])
        offsets = 4 * np.cumsum(counts, dtype=np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.asarray(ids, "<u4"))]
        return pc.binary_join_element_wise(
            pa.Array.from_buffers(pa.binary(), len(stems.dictionary), buffers).take(
                stems.indices
            ),
            _encode_texts(self.tokenizer, tails.dictionary).take(tails.indices),
            b"",
        )


def write_token_store(
    documents: DataFrame, folder: str, end_id: int, tokenizer_file: str | None = None
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ``doc_id`` order.

    Null text is treated as empty and yields only the end id. Rows with a duplicate ``doc_id`` are
    all stored, ordered by text. Rows with a null ``doc_id`` are dropped, and other columns are
    ignored. Empty input produces a store with no blocks. A text is never split across blocks,
    regardless of length. The write fails if ``folder`` already contains a store.
    """
    folder = qualify_path(documents.sparkSession, folder)
    encode = make_text_encoder(documents.sparkSession, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches_by_bytes(batches, "text", TEXT_BYTES_AT_ONCE)
        if (first_chunk := next(chunks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        relative_path = f"ids/part-{partition_id:06d}-{uuid.uuid4().hex[:12]}.ids"
        fs, base_path = resolve_filesystem(folder)
        fs.create_dir(f"{base_path}/ids")
        manifest_entries, token_offset = [], 0
        with fs.open_output_stream(f"{base_path}/{relative_path}") as stream:
            for chunk in chain([first_chunk], chunks):
                ids, lengths = encode(chunk["text"])
                block = encode_block(chunk["doc_id"].to_numpy(), lengths, ids)
                manifest_entries.append(
                    {
                        "part": partition_id,
                        "file": relative_path,
                        "offset": stream.tell(),
                        "size": len(block),
                        "first_doc_id": chunk["doc_id"][0].as_py(),
                        "start_in_part": token_offset,
                        "n_tokens": len(ids),
                    }
                )
                stream.write(block)
                token_offset += len(ids)
        yield pa.RecordBatch.from_pylist(manifest_entries)

    (
        documents.filter(F.col("doc_id").isNotNull())
        .select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_partition,
            "part long, file string, offset long, size long, first_doc_id long, "
            "start_in_part long, n_tokens long",
        )
        .write.parquet(f"{folder}/blocks")
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed uint32) for each document.

    ``start`` is the document's global token offset. A corrupt block fails the read.
    """
    folder = qualify_path(spark, folder)
    manifest_df = spark.read.parquet(f"{folder}/blocks")
    # The unpartitioned window sees only one row per writer task.
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets_df = (
        manifest_df.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .select(
            "part", F.coalesce(F.sum("total").over(preceding), F.lit(0)).alias("start")
        )
    )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(folder)
        manifest_entries = (entry for batch in batches for entry in batch.to_pylist())
        for relative_path, file_entries in groupby(
            manifest_entries, key=itemgetter("file")
        ):
            with fs.open_input_file(f"{base_path}/{relative_path}") as stream:
                for entry in file_entries:
                    stream.seek(entry["offset"])
                    doc_ids, lengths, ids = decode_block(stream.read(entry["size"]))
                    doc_ends = np.cumsum(lengths)
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": entry["start"]
                            + entry["start_in_part"]
                            + doc_ends
                            - lengths,
                            "n_tokens": lengths,
                            "ids": [
                                tokens.tobytes()
                                for tokens in np.split(ids, doc_ends[:-1])
                            ],
                        }
                    )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        manifest_df.join(partition_offsets_df, "part")
        .repartitionByRange(num_partitions, "part", "offset")
        .sortWithinPartitions("part", "offset")
        .mapInArrow(read_blocks, "doc_id long, start long, n_tokens long, ids binary")
    )


def encode_block(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize documents into a range-coded block. ``ids`` must not be empty."""
    vocab_size = int(ids.max()) + 1
    if vocab_size > 1 << (FREQUENCY_BITS - 1):
        raise ValueError(f"token ids must be below {1 << (FREQUENCY_BITS - 1)}")
    checksum = zlib.crc32(np.ascontiguousarray(ids, "<u4"))
    word_counts, words = _range_encode(ids, vocab_size)
    body = b"".join(
        [
            struct.pack(
                HEADER_FORMAT, MAGIC, len(doc_ids), len(ids), vocab_size, checksum
            ),
            doc_ids.astype("<i8").tobytes(),
            *(
                section.astype("<u4").tobytes()
                for section in (lengths, word_counts, words)
            ),
        ]
    )
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a block into doc_ids, lengths and ids. Raise ``ValueError`` on a checksum mismatch."""
    if (
        not block.startswith(MAGIC)
        or struct.pack("<I", zlib.crc32(block[:-4])) != block[-4:]
    ):
        raise ValueError("damaged token block: its bytes do not match their checksum")
    _, num_docs, num_tokens, vocab_size, checksum = struct.unpack_from(
        HEADER_FORMAT, block
    )
    doc_ids = np.frombuffer(block, "<i8", num_docs, struct.calcsize(HEADER_FORMAT))
    data = np.frombuffer(
        block, "<u4", offset=struct.calcsize(HEADER_FORMAT) + doc_ids.nbytes
    )[:-1]
    lengths, word_counts, words = np.split(
        data, [num_docs, num_docs + _count_lanes(num_tokens)]
    )
    ids = _range_decode(word_counts, words, num_tokens, vocab_size)
    if zlib.crc32(ids) != checksum:
        raise ValueError("damaged token block: its ids do not match their checksum")
    return doc_ids.copy(), lengths.astype(np.int64), ids


def _count_lanes(num_tokens: int) -> int:
    return min(MAX_LANES, math.ceil(num_tokens / MIN_IDS_PER_LANE))


class _ContextMixer:
    """Predicts each lane's next token id from a weighted mixture of three adaptive models.

    Order 0 tracks the frequency of all ids seen so far in the block. Orders 1 and 2 use the last
    one and two ids as context and predict a successor by streaming majority vote, with a confidence
    from 0 to 3. Weights are learned from each order's hit count per *mixer context* (the two
    confidences, and whether the two predictions agree). All model state is integer-valued, so the
    encoder and decoder agree on every platform.
    """

    def __init__(self, vocab_size: int, num_lanes: int) -> None:
        self.contexts = np.zeros((2, num_lanes), np.int64)
        # One order-1 entry per id, followed by the order-2 hash slots. Each entry is packed as
        # 4 * predicted id + confidence.
        self.table = np.zeros(vocab_size + PAIR_SLOTS, np.int32)
        self.id_counts = np.zeros(vocab_size, np.int64)
        self.successes = np.ones(32 * 3, np.int64)
        self.steps = 0
        self._refresh()

    def _refresh(self) -> None:
        """Normalize the counts into non-zero frequencies and mixing weights."""
        counts = 16 * self.id_counts + 1
        freqs = 1 + counts * ((1 << FREQUENCY_BITS) - len(counts)) // counts.sum()
        self.edges = np.r_[0, np.cumsum(freqs)].astype(np.int32)
        self.id_at = None
        hit_counts = self.successes.reshape(-1, 3).T
        weights = 1 + hit_counts[1:] * ((1 << WEIGHT_BITS) - 3) // hit_counts.sum(
            axis=0
        )
        self.weights = (weights[0] << WEIGHT_BITS | weights[1]).astype(np.int32)

    def predict(self) -> None:
        """Look up each lane's order-1 and order-2 predictions and its three mixing weights."""
        self.entries = self.table.take(self.contexts, mode="wrap")
        self.guesses, self.confidences = self.entries >> 2, self.entries & 3
        predictions_agree = self.guesses[0] == self.guesses[1]
        mixer_contexts = (
            8 * self.confidences[0] + 2 * self.confidences[1] + predictions_agree
        )
        self.situations = mixer_contexts.astype(np.int64)
        packed = self.weights.take(self.situations, mode="wrap")
        weights = np.stack([packed >> WEIGHT_BITS, packed & ((1 << WEIGHT_BITS) - 1)])
        self.base_weight = (1 << WEIGHT_BITS) - weights[0] - weights[1]
        self.masses = weights << FREQUENCY_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's exclusive cumulative probability and its probability in the mixture."""
        self.ids, self.hits = ids.astype(np.int64), self.guesses == ids
        low = self.edges.take(self.ids, mode="wrap")
        high = self.edges[1:].take(self.ids, mode="wrap")
        mass_below = self.masses * (self.guesses < ids)
        hit_mass = self.masses * self.hits
        starts = self.base_weight * low + mass_below[0] + mass_below[1]
        sizes = self.base_weight * (high - low) + hit_mass[0] + hit_mass[1]
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def ids_at(self, cdf_values: np.ndarray) -> np.ndarray:
        """Invert the mixture CDF: subtract the predictions' mass, then look up ids in order 0."""
        if self.id_at is None:
            all_ids = np.arange(
                len(self.id_counts), dtype=np.min_scalar_type(len(self.id_counts))
            )
            self.id_at = np.repeat(all_ids, np.diff(self.edges))
        order1_start, order2_start = self.base_weight * self.edges.take(
            self.guesses, mode="wrap"
        )
        swap_delta = (self.masses[1] - self.masses[0]) * (order1_start > order2_start)
        for start, mass in (
            (np.minimum(order1_start, order2_start), self.masses[0] + swap_delta),
            (np.maximum(order1_start, order2_start), self.masses[1] - swap_delta),
        ):
            cdf_values = np.minimum(cdf_values, np.maximum(start, cdf_values - mass))
        indices = (cdf_values / self.base_weight).astype(np.int64)
        return self.id_at.take(indices, mode="wrap").astype(np.int32)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model and each lane's context with the ids last passed to ``interval``."""
        misses = ~self.hits
        votes = (self.hits & (self.confidences < 3)).view(np.int8) - misses.view(
            np.int8
        )
        new_entries = self.entries + votes
        new_entries += (4 * ids - new_entries) * (misses & (self.confidences == 0))
        self.table[self.contexts.ravel()] = new_entries.ravel()
        pair_hashes = (self.contexts[0] * 40_503 + self.ids) & (PAIR_SLOTS - 1)
        self.contexts[0], self.contexts[1] = self.ids, len(self.id_counts) + pair_hashes

        hits = self.hits.view(np.int8)
        best_order = (hits[0] | hits[1]) + hits[1]
        np.add.at(self.id_counts, self.ids, 1)
        np.add.at(self.successes, 3 * self.situations + best_order, 1)
        self.steps += 1
        if self.steps.bit_count() == 1 or self.steps % REFRESH_STEPS == 0:
            self._refresh()


def _range_encode(ids: np.ndarray, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-encode ``ids``, returning each lane's 32-bit word count and all words in lane order.

    Each lane narrows a 64-bit interval by each id's probability. When the width drops below
    2 ** 32, the lane renormalizes and emits the high word of its lower bound. A later overflow is
    carried into that word.
    """
    num_lanes = _count_lanes(len(ids))
    num_steps = math.ceil(len(ids) / num_lanes)
    model = _ContextMixer(vocab_size, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, (1 << 64) - 1, np.uint64)
    # Words are interleaved: word n of a lane is at index n * num_lanes + lane.
    words = np.frombuffer(
        pa.allocate_buffer(4 * (num_steps + 2) * num_lanes), np.uint32
    )
    cursors = np.arange(num_lanes)
    # The last lane is padded by repeating the last id.
    tile = np.arange(num_lanes)[:, None] * num_steps + np.arange(STEPS_PER_BATCH)
    tiles = (
        ids.take(tile + start, mode="clip")
        for start in range(0, num_steps, STEPS_PER_BATCH)
    )
    for step_ids in islice(
        chain.from_iterable(x.T.astype(np.int32, "C") for x in tiles), num_steps
    ):
        model.predict()
        starts, sizes = model.interval(step_ids)
        scale = width >> (FREQUENCY_BITS + WEIGHT_BITS)
        new_low = low + scale * starts
        carry_indices = cursors[np.flatnonzero(new_low < low)] - num_lanes
        while len(carry_indices):
            words[carry_indices] += 1
            carry_indices = carry_indices[words[carry_indices] == 0] - num_lanes
        low, width = new_low, scale * sizes
        renorm_lanes = np.flatnonzero(width < 1 << 32)
        words[cursors[renorm_lanes]] = low[renorm_lanes] >> 32
        cursors[renorm_lanes] += num_lanes
        low[renorm_lanes] <<= 32
        width[renorm_lanes] <<= 32
        model.learn(step_ids)
    words[cursors], words[cursors + num_lanes] = low >> 32, low & 0xFFFFFFFF
    word_counts = cursors // num_lanes + 2
    words_by_lane = words.reshape(-1, num_lanes)[: word_counts.max()].T
    return (
        word_counts,
        words_by_lane[np.arange(word_counts.max()) < word_counts[:, None]],
    )


def _range_decode(
    word_counts: np.ndarray, words: np.ndarray, num_tokens: int, vocab_size: int
) -> np.ndarray:
    """Decode the output of ``_range_encode``. ``value`` is the code minus the interval's start."""
    num_lanes = len(word_counts)
    model = _ContextMixer(vocab_size, num_lanes)
    cursors = np.cumsum(word_counts, dtype=np.int64) - word_counts + 2
    value = words[cursors - 2].astype(np.uint64) << 32 | words[cursors - 1]
    width = np.full(num_lanes, (1 << 64) - 1, np.uint64)
    num_steps = math.ceil(num_tokens / num_lanes)
    ids = np.frombuffer(pa.allocate_buffer(4 * num_steps * num_lanes), "<u4")
    tile = np.empty((STEPS_PER_BATCH, num_lanes), np.int32)
    for step in range(num_steps):
        row = step % STEPS_PER_BATCH
        model.predict()
        scale = width >> (FREQUENCY_BITS + WEIGHT_BITS)
        tile[row] = step_ids = model.ids_at((value // scale).astype(np.int32))
        starts, sizes = model.interval(step_ids)
        value = value - scale * starts
        width = scale * sizes
        renorm_lanes = np.flatnonzero(width < 1 << 32)
        value[renorm_lanes] = value[renorm_lanes] << 32 | words[cursors[renorm_lanes]]
        cursors[renorm_lanes] += 1
        width[renorm_lanes] <<= 32
        model.learn(step_ids)
        if row == STEPS_PER_BATCH - 1 or step == num_steps - 1:
            ids.reshape(num_lanes, num_steps)[:, step - row : step + 1] = tile[
                : row + 1
            ].T
    return ids[:num_tokens]

"""Count tokens under a unigram vocabulary, reusing computation across words with a common prefix.

Text is split into pre-tokens, and tokens never span a pre-token boundary. The best segmentation of
a prefix is independent of what follows it, so each task inserts a batch's distinct pre-tokens into
a trie and computes one Viterbi score per node. Pre-tokens are further split into chunks between
bytes that are never adjacent in a vocabulary piece, so scripts written without spaces also share
trie nodes. No text is shuffled.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.llm import batches

WORD_BOUNDARY_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# Longer chunks, such as one repeated letter, would form an unbranched trie path. They run through
# the same Viterbi pass individually, about 100x faster than processing one trie node per level.
MAX_SHARED_BYTES = 1024


@dataclass(frozen=True)
class Vocabulary:
    """Log-probabilities by piece. Unknown characters fall back to `byte_score` per UTF-8 byte."""

    scores: Mapping[str, float]
    byte_score: float

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> Vocabulary:
        """Load a SentencePiece model, by default `DEFAULT_MODEL` under `$TOKENIZER_DIR`.

        No training is performed. BPE models store no probabilities, but list their pieces by
        descending frequency, so probabilities are estimated from rank using Zipf's law.
        """
        import sentencepiece

        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = [model.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            norm = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * norm) for rank in range(1, len(ids) + 1)]
        return cls(dict(zip(model.id_to_piece(ids), scores)), min(scores) - 10)


class Segmenter:
    """Viterbi segmenter that breaks ties in favour of the longer final piece."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = {bytes([byte]): vocabulary.byte_score for byte in range(256)}
        pieces |= {piece.encode(): score for piece, score in vocabulary.scores.items()}
        # Every prefix of a piece is a matcher state. Only complete pieces have a finite score.
        self.scores = {
            piece[:i]: -math.inf for piece in pieces for i in range(len(piece))
        } | pieces
        states = {prefix: state for state, prefix in enumerate(sorted(self.scores))}
        transitions = sorted(
            (states[p[:-1]] << 8 | p[-1], state) for p, state in states.items() if p
        )
        self.step_keys, self.step_states = np.array(
            [*transitions, (1 << 62, -1)]
        ).T.copy()
        self.state_scores = np.array(
            [*(self.scores[prefix] for prefix in states), -math.inf]
        )
        self.are_apart = np.ones((256, 256), bool)
        for pair in {tuple(prefix[-2:]) for prefix in states if len(prefix) > 1}:
            self.are_apart[pair] = False

    def count(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token in a binary array."""
        data, offsets = batches.flatten(pretokens)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.are_apart[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = batches.binary_slices(
            data, boundaries[:-1], boundaries[1:]
        ).dictionary_encode()
        chunk_data, chunk_offsets = batches.flatten(chunks.dictionary)
        lengths = np.diff(chunk_offsets)
        order = pc.sort_indices(chunks.dictionary).to_numpy()
        counts = np.zeros(len(order), np.int64)
        short_ids = order[lengths[order] <= MAX_SHARED_BYTES]
        counts[short_ids] = self._count_in_trie(
            chunk_data, chunk_offsets[short_ids], lengths[short_ids]
        )
        for long_id in np.flatnonzero(lengths > MAX_SHARED_BYTES):
            counts[long_id] = self.count_alone(chunks.dictionary[long_id].as_py())
        cumulative_counts = np.append(0, np.cumsum(counts[chunks.indices.to_numpy()]))
        return np.diff(cumulative_counts[np.searchsorted(boundaries, offsets)])

    def count_alone(self, pretoken: bytes) -> int:
        """Count the tokens of a single pre-token with a constant-memory Viterbi pass."""
        best_by_end = {0: (0.0, 0)}
        for start in range(len(pretoken)):
            prefix_score, n_tokens = best_by_end.pop(start)
            for end in range(start + 1, len(pretoken) + 1):
                if (score := self.scores.get(pretoken[start:end])) is None:
                    break
                if end not in best_by_end or prefix_score + score > best_by_end[end][0]:
                    best_by_end[end] = (prefix_score + score, n_tokens + 1)
        return best_by_end[len(pretoken)][1]

    def _count_in_trie(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Count tokens in sorted chunks by building a trie level by level, scoring each node once.

        A partial match holds, for each node, the matcher state of a piece that starts at one of its
        ancestors, plus that ancestor's score and token count. State -1 means no piece has that
        prefix.
        """
        terminal_counts = np.zeros(len(starts), np.int32)
        active = np.arange(len(starts))
        node = np.zeros(len(starts), np.int64)
        depth = 0
        best_score = np.zeros(1)
        n_tokens = np.zeros(1, np.int32)
        partial_matches = []
        while len(active):
            edges = node << 8 | data[starts[active] + depth]
            run_starts = batches.run_starts(edges)
            parent = edges[run_starts] >> 8
            byte = edges[run_starts] & 255
            node = np.repeat(
                np.arange(len(run_starts)), np.diff(run_starts, append=len(edges))
            )
            matches = [
                (np.zeros(len(best_score), np.int64), best_score, n_tokens),
                *partial_matches,
            ]
            best_score = np.full(len(parent), -math.inf)
            n_tokens = np.zeros(len(parent), np.int32)
            partial_matches = []
            for state, prefix_score, prefix_count in matches:
                if (state := self._step(state[parent], byte)).max() >= 0:
                    prefix_score = prefix_score[parent]
                    prefix_count = prefix_count[parent]
                    score = prefix_score + self.state_scores[state]
                    n_tokens = np.where(score >= best_score, prefix_count + 1, n_tokens)
                    best_score = np.maximum(best_score, score)
                    partial_matches.append((state, prefix_score, prefix_count))
            is_terminal = lengths[active] == (depth := depth + 1)
            terminal_counts[active[is_terminal]] = n_tokens[node[is_terminal]]
            active = active[~is_terminal]
            node = node[~is_terminal]
        return terminal_counts

    def _step(self, states: np.ndarray, byte: np.ndarray) -> np.ndarray:
        active = np.flatnonzero(states >= 0)
        keys = states[active] << 8 | byte[active]
        positions = self.step_keys.searchsorted(keys)
        states[active] = np.where(
            self.step_keys[positions] == keys, self.step_states[positions], -1
        )
        return states


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", output: str = "tokens"
) -> DataFrame:
    """Add a `struct<n_pretokens, n_tokens>` column.

    As in SentencePiece, a space is prepended to the text, and each space becomes a word boundary
    marker that starts a pre-token. Each newline is a separate pre-token. Null and empty texts have
    zero tokens, texts and pre-tokens are never truncated, and duplicate rows are each counted.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make_worker():
        segmenter = Segmenter(broadcast_vocabulary.value)
        return lambda texts: _count_tokens(segmenter, texts)

    schema = "n_pretokens bigint, n_tokens bigint"
    counts = batches.map_texts(docs, batches.text_bytes(text), schema, make_worker)
    return docs.withColumn(output, counts)


def aggregate_token_counts(
    counts_df: DataFrame, *keys: str, column: str = "tokens"
) -> DataFrame:
    """Aggregate the output of `with_token_counts` into document and token totals by `keys`."""
    n_tokens = F.sum(F.col(column)["n_tokens"]).alias("n_tokens")
    return counts_df.groupBy(*keys).agg(F.count("*").alias("n_docs"), n_tokens)


def _pretokenize(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as space-delimited pre-tokens."""
    marker = WORD_BOUNDARY_MARKER.encode()
    for text in texts.to_pylist():
        yield text and marker + text.replace(b" ", b" " + marker).replace(
            b"\n", b" \n "
        )


def _count_tokens(segmenter: Segmenter, texts: pa.Array) -> pa.StructArray:
    pretokens = pc.split_pattern(pa.array(_pretokenize(texts), pa.large_binary()), " ")
    encoded = pretokens.values.dictionary_encode()
    counts = segmenter.count(encoded.dictionary)[encoded.indices.to_numpy()]
    text_starts = pretokens.offsets.to_numpy()[:-1]
    sums = [
        np.add.reduceat(values, text_starts, dtype=np.int64)
        for values in (counts > 0, counts)
    ]
    return pa.StructArray.from_arrays(sums, ["n_pretokens", "n_tokens"])

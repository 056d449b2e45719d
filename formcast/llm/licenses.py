"""Scan documents for license notices with an exact set-similarity join.

Tokens are word bigrams. Texts are split into blocks that overlap by more than the longest template,
so every notice fits entirely within some block. A single scan filters each block to the tokens that
occur in templates. These tokens are ranked by ascending corpus frequency, and each block is then
joined with the templates using `ContainmentIndex`. The template list is small and is shipped to every
task, so only the token counts are shuffled.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, flatten

from formcast.llm.arrays import sizes_to_offsets, isin_sorted, list_array
from formcast.llm.containment import ContainmentIndex
from formcast.llm.license_notices import PHRASES, TEMPLATES, LicenseTemplate
from formcast.llm.shards import materialize
from formcast.llm.text import (
    ALPHANUMERIC,
    Words,
    map_texts,
    sanitized_text,
    window_starts,
)

_WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")
_NOTICE_TYPE = pa.struct(
    {
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "containment": pa.float64(),
    }
)
_PHRASE_SCAN_SCHEMA = (
    "doc_id long, n_words long, phrases array<struct<start: long, label: string>>"
)
_BLOCKS_FIELD = "blocks array<struct<start: long, tokens: array<long>>>"
_NOTICES_FIELD = (
    "notices array<struct<label: string, start: long, end: long, containment: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.7,
) -> DataFrame:
    """Return `n_words` and the matched license `phrases` and `notices` for each document.

    `phrases` lists the `start` and `label` of every exact phrase match. `notices` lists every block,
    with word offsets `start` and `end`, that includes a template's key and whose `containment` of the
    template's tokens is at least `threshold`. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased.

    All rows are returned, including those with null or duplicate ids. A null text has zero words,
    and an empty input produces an empty result.
    """
    catalogue = _Catalogue(templates, phrases, threshold)
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    scanned = materialize(
        map_texts(texts, catalogue.scan, f"{_PHRASE_SCAN_SCHEMA}, {_BLOCKS_FIELD}")
    )
    tokens = scanned.select(explode(flatten("blocks.tokens")).alias("token"))
    # Safe to collect: at most one row per template token.
    frequencies = dict(tokens.groupBy("token").count().collect())
    return scanned.mapInArrow(
        lambda batches: catalogue.join(frequencies, batches),
        f"{_PHRASE_SCAN_SCHEMA}, {_NOTICES_FIELD}",
    )


class _Catalogue:
    """License phrases and templates, with words and tokens encoded as integer ids."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        phrases: Mapping[str, str],
        threshold: float,
    ):
        word_to_id: dict[bytes, int] = {}

        def encode_words(text: str) -> list[int]:
            return [
                word_to_id.setdefault(word, len(word_to_id))
                for word in _WORD.findall(text.encode().lower())
            ]

        def encode_bigrams(text: str) -> list[int]:
            return sorted(
                {first << 32 | second for first, second in pairwise(encode_words(text))}
            )

        self._threshold = threshold
        self._labels = [template.label for template in templates]
        self._phrases = [
            (word_ids, label)
            for phrase, label in phrases.items()
            if (word_ids := encode_words(phrase))
        ]
        self._step = (
            3
            * max(
                (len(encode_words(template.text)) for template in templates), default=0
            )
            // 2
            + 1
        )
        text_bigrams = [encode_bigrams(template.text) for template in templates]
        key_bigrams = [encode_bigrams(template.key) for template in templates]
        self._pairs = np.array(
            sorted(set().union(*text_bigrams, *key_bigrams)), np.int64
        )
        self._templates = [
            np.searchsorted(self._pairs, bigrams) for bigrams in text_bigrams
        ]
        self._keys = [
            frozenset(np.searchsorted(self._pairs, bigrams).tolist())
            for bigrams in key_bigrams
        ]
        self._vocabulary = pa.array(word_to_id, pa.binary())

    def scan(self, chunk: pa.RecordBatch) -> dict:
        words = Words(pc.ascii_lower(chunk["text"]), ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.spelled(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(words.borders),
            "phrases": self._phrase_places(words, word_ids),
            "blocks": self._blocks(words, word_ids),
        }

    def join(
        self, frequencies: Mapping[int, int], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tokens_by_frequency = sorted(
            range(len(self._pairs)), key=lambda token: frequencies.get(token, 0)
        )
        token_ranks = {token: rank for rank, token in enumerate(tokens_by_frequency)}
        index = ContainmentIndex(
            [sorted(map(token_ranks.get, tokens)) for tokens in self._templates],
            self._threshold,
        )

        def find_notices(n_words: int, blocks: list[dict]) -> list[tuple]:
            return [
                (
                    self._labels[template_idx],
                    block["start"],
                    min(block["start"] + 2 * self._step, n_words),
                    containment,
                )
                for block in blocks
                for template_idx, containment in sorted(
                    index.contained(sorted(map(token_ranks.get, block["tokens"])))
                )
                if self._keys[template_idx].issubset(block["tokens"])
            ]

        for batch in batches:
            notices = list(
                map(
                    find_notices,
                    batch["n_words"].to_pylist(),
                    batch["blocks"].to_pylist(),
                )
            )
            yield batch.drop_columns("blocks").append_column(
                "notices", pa.array(notices, pa.list_(_NOTICE_TYPE))
            )

    def _phrase_places(self, words: Words, word_ids: np.ndarray) -> pa.ListArray:
        matches = []
        for phrase, label in self._phrases:
            positions = np.flatnonzero(word_ids == phrase[0])
            positions = positions[
                positions + len(phrase) <= words.borders[words.locate(positions)[0] + 1]
            ]
            for offset, word_id in enumerate(phrase):
                positions = positions[word_ids[positions + offset] == word_id]
            matches += [(position, label) for position in positions.tolist()]
        matches.sort()
        positions = np.array([position for position, _ in matches], np.int64)
        fields = [
            words.locate(positions)[1],
            pa.array([label for _, label in matches], pa.string()),
        ]
        return list_array(
            np.searchsorted(positions, words.borders),
            pa.StructArray.from_arrays(fields, ["start", "label"]),
        )

    def _blocks(self, words: Words, word_ids: np.ndarray) -> pa.ListArray:
        """Split texts into blocks, where block `i` spans steps `i` to `i + 2`. Omit blocks with no tokens."""
        positions = window_starts(words.borders, 2)
        positions = positions[
            (word_ids[positions] >= 0) & (word_ids[positions + 1] >= 0)
        ]
        positions = positions[
            isin_sorted(
                word_ids[positions] << 32 | word_ids[positions + 1], self._pairs
            )
        ]
        tokens = np.searchsorted(
            self._pairs, word_ids[positions] << 32 | word_ids[positions + 1]
        )
        word_offsets = words.locate(positions)[1]
        starts = positions - word_offsets % self._step
        in_previous_block = (word_offsets >= self._step) & (
            (word_offsets + 1) % self._step > 0
        )
        entries = np.unique(
            np.append(
                starts << 32 | tokens,
                (starts - self._step << 32 | tokens)[in_previous_block],
            )
        )
        starts, sizes = np.unique(entries >> 32, return_counts=True)
        fields = [
            words.locate(starts)[1],
            list_array(sizes_to_offsets(sizes), entries % 2**32),
        ]
        return list_array(
            np.searchsorted(starts, words.borders),
            pa.StructArray.from_arrays(fields, ["start", "tokens"]),
        )

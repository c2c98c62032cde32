"""Encode texts into token ids, a word at a time.

Text encoders of the word kind drop white space and never merge across it, so
the ids of a text are the ids of its words in order.  Corpora repeat words far
more often than texts: Arrow finds the distinct words of many texts at once, only
words not met before reach the tokenizer, and the ids are laid out by numpy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Ids are laid out for slices of about this many bytes of text, which bounds the arrays in memory.
SLICE_BYTES = 2_000_000
#: Slices whose words are looked up together: the more, the fewer words occur in several lookups.
SLICES_PER_LOOKUP = 8
#: Words remembered by a worker process; beyond it the memory starts afresh.
REMEMBERED_WORDS = 300_000
#: Punctuation after a word; not the apostrophe, which can join the letters after it.
_TAIL = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_WORDS_PER_LINE = 1000
_WORDS_AT_ONCE = 50_000
#: Lines given to the tokenizer at once; its results take many times the memory of the ids.
_LINES_PER_CALL = 32


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _split(word: str) -> tuple[str, str]:
    """Letters in lower case and the punctuation after them, which are separate tokens;
    any other word stays whole.  Capital sigma has two lower-case forms and is left alone."""
    core = word.rstrip(_TAIL)
    lower = core if "\u03a3" in core else core.lower()
    return (lower, word[len(core):]) if lower.isalpha() else (word, "")


class WordEncoder:
    """Token ids of texts for a tokenizer file that lower-cases, splits letters from
    punctuation, marks the last token of a word with ``</w>`` and drops white space."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), _LINES_PER_CALL):
            for found in self.tokenizer.encode_batch_fast(texts[at:at + _LINES_PER_CALL], add_special_tokens=False):
                yield np.array(found.ids, "<u4")

    def _learn(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of each of ``parts``: words of letters many to a line, which is faster, the others alone."""
        learnt: dict[str, bytes] = {}
        alone = [part for part in parts if not part.isalpha()]
        plain = [part for part in parts if part.isalpha()]
        lines = [plain[i:i + _WORDS_PER_LINE] for i in range(0, len(plain), _WORDS_PER_LINE)]
        for line, ids in zip(lines, self._encode([" ".join(line) for line in lines])):
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) == len(line):
                raw = ids.tobytes()
                learnt.update(zip(line, map(raw.__getitem__, map(slice, [0, *ends], ends))))
            else:
                alone += line
        learnt.update(zip(alone, (ids.tobytes() for ids in self._encode(alone))))
        return learnt

    def _ids(self, words: list[str], often: np.ndarray) -> list[bytes]:
        """The ids of each word, from memory where it was met before.  Only words that are there ``often``
        are remembered: most distinct words of a corpus hardly ever return."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        known = self.known
        ids = list(map(known.get, words))
        unknown = [i for i, found in enumerate(ids) if found is None]
        for at in range(0, len(unknown), _WORDS_AT_ONCE):
            new = unknown[at:at + _WORDS_AT_ONCE]
            parts = [_split(words[i]) for i in new]
            learnt = self._learn(list({part for pair in parts for part in pair if part not in known}))
            of = lambda part: known[part] if part in known else learnt[part]
            for i, (core, tail) in zip(new, parts):
                ids[i] = of(core) + of(tail) if tail else of(core)
            known.update((words[i], ids[i]) for i in new if often[i])
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield slices ``(first row, ids, edges)``: row ``first + i`` has the ids
        ``ids[edges[i]:edges[i + 1]]``, ``end_id`` last.  NULL counts as the empty text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        lengths = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        cuts = [0]
        while cuts[-1] < len(texts):
            before = lengths[cuts[-1] - 1] if cuts[-1] else 0
            cuts.append(max(cuts[-1] + 1, int(np.searchsorted(lengths, before + SLICE_BYTES, "right"))))
        for at in range(0, len(cuts) - 1, SLICES_PER_LOOKUP):
            rows = cuts[at:at + SLICES_PER_LOOKUP + 1]
            words = pc.ascii_split_whitespace(texts.slice(rows[0], rows[-1] - rows[0]))
            offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
            coded = words.flatten().dictionary_encode()
            index = coded.indices.to_numpy(zero_copy_only=False)
            distinct = coded.dictionary.to_pylist()
            del words, coded
            pa.default_memory_pool().release_unused()  # else the process keeps it, also through later work
            ids = self._ids(distinct, np.bincount(index, minlength=len(distinct)) > 1)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(ids), "<u4")
            for first, stop in zip(rows, rows[1:]):
                edges = offsets[first - rows[0]:stop - rows[0] + 1]
                yield first, *_lay_out(index[edges[0]:edges[-1]], edges - edges[0], starts, sizes, flat, end_id)


def _lay_out(index: np.ndarray, edges: np.ndarray, starts: np.ndarray, sizes: np.ndarray, flat: np.ndarray,
             end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and edges of texts whose words are ``index[edges[i]:edges[i + 1]]``; word ``w`` has ``sizes[w]`` ids in
    ``flat`` from ``starts[w]``."""
    taken = sizes[index]
    ends = np.concatenate(([0], np.cumsum(taken)))
    where = np.repeat((starts[index] - ends[:-1]).astype(np.int32), taken)
    where += np.arange(ends[-1], dtype=np.int32)
    edges = ends[edges]
    return np.insert(flat[where], edges[1:], np.uint32(end_id)), edges + np.arange(len(edges))


@cache
def encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of ``tokenizer_file``; a worker process keeps it from task to task."""
    return WordEncoder(tokenizer_file)

"""Languages of texts, word by word.

The script of a word says which languages it can be in, a model of three-byte sequences
scores it in each of them, and the Viterbi algorithm labels the words so that the sum of the
scores is best, less a penalty for each switch of language. Mixed texts so fall into spans.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogmend.llm.tables import sample
from catalogmend.llm.words import CHUNK_BYTES, word_bounds
from catalogmend.session import ship_package

UNKNOWN = "und"

#: Language of all texts with letters when there was nothing to learn from (ISO 639: no code).
UNCODED = "mis"

#: Scripts that are written together in one language.
JOINT_SCRIPTS = {"HIRAGANA": "CJK", "KATAKANA": "CJK"}


@cache
def _scripts() -> tuple[int, np.ndarray]:
    """The number of scripts, and the script of a character by its first two UTF-8 bytes; 0 if it is no letter.

    The first word of a letter's Unicode name is its script. Two bytes stand for 64 characters, or
    4096 beyond U+FFFF, and these count as the script of most letters among them.
    """
    found: dict[int, Counter] = defaultdict(Counter)
    for char in filter(str.isalpha, map(chr, chain(range(0xD800), range(0xE000, 0x32000)))):
        data = char.encode()
        name = unicodedata.name(char, "OTHER").split()[0].split("-")[0]
        # The second byte of a two-byte character does not matter, nor what follows an ASCII letter.
        found[data[0] << 8 | (data[1] if len(data) > 2 else 0)][JOINT_SCRIPTS.get(name, name)] += 1
    most = {first: scripts.most_common(1)[0][0] for first, scripts in found.items()}
    numbers = {script: n + 1 for n, script in enumerate(sorted(set(most.values())))}
    table = np.zeros(1 << 16, dtype=np.int16)
    for first, script in most.items():
        table[first : first + (1 if first >> 8 >= 0xE0 else 256)] = numbers[script]
    return len(numbers), table


def _script_of(data: np.ndarray) -> np.ndarray:
    """Script of the character that begins at each byte, 0 within characters and where there is no letter."""
    pairs = data.astype(np.uint16) << np.uint16(8)
    pairs[:-1] |= data[1:]
    return _scripts()[1][pairs]


_SLOTS = 1 << 16


def _slots(data: np.ndarray) -> np.ndarray:
    """Table slot of the three bytes that end at each place."""
    code = np.zeros(len(data), dtype=np.uint32)
    code += data
    code[1:] += data[:-1].astype(np.uint32) << np.uint32(8)
    code[2:] += data[:-2].astype(np.uint32) << np.uint32(16)
    return (code * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Learned languages, log-likelihoods per table slot, and the scripts that each one uses."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray
    switch_penalty: float = 12.0

    @classmethod
    def fit(cls, texts: list[str], labels: list[str]) -> LanguageModel:
        languages = sorted(set(labels))
        counts = np.full((len(languages), _SLOTS), 0.5)
        scripts = np.zeros((len(languages), _scripts()[0] + 1))
        for text, label in zip(texts, labels):
            data = np.frombuffer(b" " + text.lower().encode() + b" ", dtype=np.uint8)
            n = languages.index(label)
            counts[n] += np.bincount(_slots(data), minlength=_SLOTS)
            scripts[n] += np.bincount(_script_of(data), minlength=scripts.shape[1])
        logs = np.log(counts / counts.sum(axis=1, keepdims=True))
        allowed = scripts >= 0.01 * scripts[:, 1:].sum(axis=1, keepdims=True)
        allowed[:, 0] = True
        return cls(languages, (logs - logs.mean(axis=0)).T.astype(np.float32).copy(), allowed.T.copy())

    def word_scores(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and scores per language of the words in ``data``, and which words have letters."""
        starts, ends = word_bounds(data)
        if not len(starts):
            return starts, np.zeros((0, len(self.languages)), np.float32), np.zeros(0, bool)
        # The separator after a word belongs to it: its sequence is typical of word ends.
        each = self.scores[_slots(data)]
        sums = np.add.reduceat(each, starts, axis=0)
        script = np.maximum.reduceat(_script_of(data), starts)
        can = self.allowed[script]
        narrowed = np.where(can | ~can.any(axis=1, keepdims=True), sums, sums - 50)
        return starts, np.where((script > 0)[:, None], narrowed, 0), script > 0

    def label(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Best language of every word, for texts whose words lie between ``offsets``.

        All texts advance together by one word a step.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        firsts, sorted_lengths = offsets[:-1][order], lengths[order]
        active = np.searchsorted(-sorted_lengths, -np.arange(sorted_lengths[0] if len(order) else 0), side="left")
        labels = np.zeros(len(scores), dtype=np.int16)
        came_from = np.zeros(scores.shape, dtype=np.int16)
        total = np.zeros((len(order), len(self.languages)), dtype=np.float64)
        stay = np.arange(len(self.languages), dtype=np.int16)
        for step, n in enumerate(active.tolist()):
            now, at = total[:n], firsts[:n] + step
            best = now.argmax(axis=1)
            jump = now[np.arange(n), best][:, None] - self.switch_penalty
            came_from[at] = np.where(now >= jump, stay, best[:, None])
            total[:n] = np.maximum(now, jump) + scores[at]
        state = total.argmax(axis=1).astype(np.int16)
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            at = firsts[:n] + step
            labels[at] = state[:n]
            state[:n] = came_from[at, state[:n]]
        return labels


#: Words without any letter; the same separators as in ``words``.
_NO_LETTER = re.compile(r"(?<![^ \t-\r])(?:[^\w \t-\r]|[\d_])+(?![^ \t-\r])")


def _scorable(text: str) -> bytes:
    """The text in lower case; digits and signs of a script do not pass for its letters."""
    text = text.lower()
    if not text.isascii():
        text = _NO_LETTER.sub(lambda word: word[0].encode("ascii", "replace").decode(), text)
    return text.encode()


def _groups(texts: list[str | None]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        data = _scorable(text or "")
        if group and size + len(data) > 4 * CHUNK_BYTES:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data)
    if group:
        yield group


def _spans(labels: np.ndarray, languages: list[str]) -> list[dict]:
    cuts = np.flatnonzero(np.diff(labels)) + 1
    starts, ends = [0, *cuts.tolist()], [*cuts.tolist(), len(labels)]
    return [{"lang": languages[labels[a]], "start": a, "end": b} for a, b in zip(starts, ends)] if len(labels) else []


SPANS = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _detect(shared_model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared_model.value
        for batch in batches:
            texts, found, shares, spans = batch.column(batch.num_columns - 1).to_pylist(), [], [], []
            for group in _groups(texts):
                # Long texts are scored in pieces, so that memory follows the piece, not the text.
                parts = [model.word_scores(np.frombuffer(piece, np.uint8))[1:] for text in group for piece in _pieces(text)]
                counts = iter([len(p[0]) for p in parts])
                words = [sum(next(counts) for _ in _pieces(text)) for text in group]
                offsets = np.concatenate([[0], np.cumsum(words)]).astype(np.int64)
                scores, lettered = (np.concatenate(x) for x in zip(*parts))
                labels = model.label(scores, offsets)
                for n, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    own = np.bincount(labels[a:b][lettered[a:b]], minlength=1)
                    if not any(map(str.isalpha, texts[len(found)] or "")):
                        found.append(UNKNOWN), shares.append(0.0), spans.append([])
                        continue
                    best = int(own.argmax())
                    found.append(model.languages[best])
                    shares.append(float(own[best] / max(1, own.sum())))
                    spans.append(_spans(labels[a:b], model.languages))
            columns = [*batch.columns[:-1], pa.array(found, pa.string()), pa.array(shares), pa.array(spans, SPANS)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "lang_pred", "score", "spans"])

    return run


def _pieces(text: bytes) -> list[bytes]:
    """The text in pieces that end at white space, each with a space before and after."""
    pieces, at = [], 0
    while at < len(text) or not pieces:
        end = at + CHUNK_BYTES
        end = len(text) if end >= len(text) else max(text.find(b" ", end), -1)
        end = len(text) if end < 0 else end
        pieces.append(b" " + text[at:end] + b" ")
        at = end
    return pieces


def fit_languages(labelled: DataFrame, text_col="text", lang_col="lang", max_rows: int = 6000) -> LanguageModel:
    """Learn from about ``max_rows`` rows that have a text and a language, as many of each language.

    See ``tables.sample`` for the choice of rows. Without such rows the model knows one language, ``mis``.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = sorted(tuple(r) for r in sample(usable, max_rows, by=lang_col).select(lang_col, text_col).collect())
    rows = rows or [(UNCODED, "")]
    return LanguageModel.fit([text for _, text in rows], [lang for lang, _ in rows])


def detect_languages(documents: DataFrame, model: LanguageModel, text_col="text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``lang_pred, score, spans``: one row per input row.

    ``lang_pred`` is the language of most words, of equally many the first by name, ``score`` its share of the words with letters,
    and ``spans`` lists runs of words (``lang, start, end``; end exclusive) of one language. A
    NULL text or one without any letter gets ``und``, score 0 and no spans.
    """
    spark = documents.sparkSession
    ship_package(spark)
    kept = documents.select(*keep)
    schema = T.StructType(kept.schema.fields).add("lang_pred", "string").add("score", "double")
    span = T.StructType().add("lang", "string").add("start", "integer").add("end", "integer")
    schema = schema.add("spans", T.ArrayType(span))
    texts = documents.select(*keep, F.col(text_col).cast("string").alias("_text_to_label"))
    return texts.mapInArrow(_detect(spark.sparkContext.broadcast(model)), schema)

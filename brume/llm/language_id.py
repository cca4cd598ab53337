"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of bits. A run of three letters is the exclusive or of its
letters' vectors, each rotated by its place in the run, so that the same letters in another
order give an unrelated vector. A text is the sum of its runs, with bits counted as +1 and -1,
and a language the sum of its texts. The language whose vector points most nearly in a text's
direction is the prediction.

Letter vectors are computed from code points, so any script has them and nothing is stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.text_arrays import scramble, slices

DIMENSIONS = 1024
UNKNOWN = "und"
RUNS_AT_ONCE = 4096
"""Run vectors held at a time; bounds memory for texts with ever new runs."""


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit vector per language, and the direction that all languages share."""

    languages: list[str]
    common: np.ndarray
    vectors: np.ndarray

    def nearest(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text vector, the nearest language's place in ``languages`` and the cosine."""
        cosines = unit(unit(texts) - self.common) @ self.vectors.T
        best = cosines.argmax(axis=1)
        return best, cosines[np.arange(len(best)), best]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay as they are."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths == 0, 1, lengths)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """The random bits of each code point, packed in bytes; code 0 stands for what parts words."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    seeds = scramble(codes.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D))
    return scramble(seeds[:, None] + words * np.uint64(0x9E3779B97F4A7C15)).view(np.uint8)


def run_vectors(runs: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Runs of three places in ``alphabet``, 18 bits each, as vectors of +1 and -1."""
    letters = letter_vectors(alphabet)
    bound = np.zeros((len(runs), DIMENSIONS // 8), dtype=np.uint8)
    for place in range(3):
        bound ^= np.roll(letters, place, axis=1)[(runs >> np.int64(18 * place)) & np.int64(0x3FFFF)]
    return np.unpackbits(bound, axis=1).astype(np.float32) * 2 - 1


def bundle(texts: pa.Array, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of all run vectors in each group of texts, and whether it has a letter at all.

    ``group`` numbers each text's group from 0, below 512. Letters count in lower case;
    whatever stands between two words counts as one blank.
    """
    size = int(group.max(initial=-1)) + 1
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    joined = "\n".join(["", *lowered.to_pylist(), ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    present = np.flatnonzero(np.bincount(codes))
    alphabet = np.array([0, *(c for c in present.tolist() if chr(c).isalpha())])
    places = np.zeros(present[-1] + 1, dtype=np.int64)
    places[alphabet[1:]] = np.arange(1, len(alphabet))
    letters = places[codes]
    keep = letters != 0
    keep[1:] |= keep[:-1].copy()
    keep[0] = True
    lengths = pc.utf8_length(lowered).to_numpy(zero_copy_only=False) + 1
    owner = np.repeat(group, lengths)[keep[1:]]
    letters = letters[keep]
    vectors = np.zeros((size, DIMENSIONS), dtype=np.float32)
    middle = np.flatnonzero(letters[1:-1]) + 1
    if not len(middle):
        return vectors, np.zeros(size, dtype=bool)
    # Group, then run, in one number: equal ones are counted by sorting.
    cells = np.sort(owner[middle - 1] << 54 | letters[middle - 1] | letters[middle] << 18 | letters[middle + 1] << 36)
    firsts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    counts, cells = np.diff(np.append(firsts, len(cells))), cells[firsts]
    runs, which = np.unique(cells & ((1 << 54) - 1), return_inverse=True)
    owner = cells >> 54
    for first in range(0, len(runs), RUNS_AT_ONCE):
        block = runs[first : first + RUNS_AT_ONCE]
        here = (which >= first) & (which < first + len(block))
        table = np.zeros((size, len(block)), dtype=np.float32)
        table[owner[here], which[here] - first] = counts[here]
        vectors += table @ run_vectors(block, alphabet)
    return vectors, np.bincount(owner, minlength=size) > 0


def fit_languages(documents: DataFrame, language: str = "lang") -> LanguageProfiles:
    """Profiles of all languages named in the column ``language``, from all rows that have one.

    Every task adds up the run vectors of its texts, one sum per language, so the shuffle and
    the driver see one vector of 8 KB per task and language, whatever the number of texts.
    Texts without letters and rows without a language add nothing.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", max_rows=500):
                names = part.column("language").dictionary_encode()
                vectors, _ = bundle(part.column("text"), names.indices.to_numpy(zero_copy_only=False).astype(np.int64))
                for name, vector in zip(names.dictionary.to_pylist(), vectors.astype(np.float64)):
                    sums[name] = sums.get(name, 0) + vector
        if sums:
            yield pa.RecordBatch.from_arrays([
                pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64())),
            ], ["language", "total"])

    known = documents.select("text", F.col(language).cast("string").alias("language")).where("language is not null and text is not null")
    parts = known.mapInArrow(add_up, "language string, total array<double>").select("language", F.posexplode("total"))
    rows = parts.groupBy("language", "pos").agg(F.sum("col").alias("total")).groupBy("language").agg(
        F.array_sort(F.collect_list(F.struct("pos", "total"))).getField("total").alias("total")
    ).orderBy("language").collect()
    rows = [row for row in rows if any(row.total)]
    sums = unit(np.array([row.total for row in rows]).reshape(len(rows), DIMENSIONS))
    common = sums.mean(axis=0) if len(rows) > 1 else np.zeros(DIMENSIONS)
    return LanguageProfiles([row.language for row in rows], common.astype(np.float32), unit(sums - common).astype(np.float32))


def identify_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the cosine with that language (0 to 1).

    A null, empty or letterless text is ``und`` with score 0, and so is every text if no
    language was learned. Whole texts count, other columns are ignored, and repeated rows get
    equal results. Ties go to the language that comes first in the alphabet.
    """
    names = pa.array([*profiles.languages, UNKNOWN], pa.string())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", max_rows=500):
                vectors, lettered = bundle(part.column("text"), np.arange(len(part)))
                best, score = np.full(len(part), len(names) - 1), np.zeros(len(part))
                known = lettered & (len(names) > 1)
                if known.any():
                    best[known], score[known] = profiles.nearest(vectors[known])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), names.take(pa.array(best)), pa.array(np.clip(score, 0, 1).astype(float))],
                    ["doc_id", "lang_pred", "score"],
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )

"""Smith-Waterman local alignment of word sequences."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end word offsets in `passage`."""
    score, query_end, passage_end = _best_cell(query, passage)
    _, _, length = _best_cell(query[:query_end][::-1], passage[:passage_end][::-1])
    return score, passage_end - length, passage_end


def _best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum of the scoring matrix and the row and column where it first occurs.

    With a linear gap penalty, gaps along a row reduce to a running maximum, so each row is vectorized.
    """
    gap_scores = GAP * np.arange(len(passage) + 1)
    scores = np.zeros_like(gap_scores)
    best = (0, 0, 0)
    for row, word in enumerate(query, 1):
        scores[1:] = np.maximum(
            scores[:-1] + np.where(passage == word, MATCH, MISMATCH), scores[1:] + GAP
        )
        scores = np.maximum.accumulate(np.maximum(scores, 0) - gap_scores) + gap_scores
        column = int(scores.argmax())
        if scores[column] > best[0]:
            best = int(scores[column]), row, column
    return best

"""Similarity threshold and MinHash LSH parameters for detecting near-duplicate lines."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LineSimilarity:
    """Lines match at a Jaccard similarity of ``threshold`` or more on ``shingle``-character n-grams.

    A signature has ``bands`` bands of ``rows`` MinHash values. Two lines with similarity ``j``
    share at least one band with probability ``1 - (1 - j ** rows) ** bands``: by default 99% at
    0.8, and 99.99% at 0.88 and above.
    """

    threshold: float = 0.8
    shingle: int = 5
    bands: int = 12
    rows: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or not 0 < self.rows < 8
            or min(self.shingle, self.bins) < 1
        ):
            raise ValueError(
                "Expected a threshold in (0, 1], a shingle, and bands of 1 to 7 rows"
            )

    @property
    def bins(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.rows

"""Choose the number of MinHash LSH bands for a target false-negative rate."""

import math


def bands_needed(similarity: float, rows_per_band: int, miss_probability: float) -> int:
    """Return the fewest bands that miss a pair of this Jaccard similarity with at most `miss_probability`."""
    if similarity >= 1:
        return 1
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**rows_per_band))
    )

"""What estimates may lose of the pairs that the bands find."""

from math import comb

from rosterkit.llm.near_duplicates import BANDS, MARGIN, ROWS


def test_estimates_lose_fewer_pairs_than_the_bands():
    alike, n = 0.75, BANDS * ROWS
    differ = (1 - alike) * 15 / 16
    lost = sum(
        comb(n, k) * differ**k * (1 - differ) ** (n - k) for k in range(n + 1) if 1 - k / n / (15 / 16) < alike - MARGIN
    )
    assert lost < (1 - alike**ROWS) ** BANDS

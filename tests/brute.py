"""Brute-force reference implementations used to check distributed operators."""

import pandas as pd


def cooldown_reference(rows: list[tuple], gap_micros: int) -> list[int]:
    """msg_seq of alerts fired, scanning each product's events in time order.

    ``rows`` are (msg_seq, event_time_micros, product_id) tuples.
    """
    df = pd.DataFrame(rows, columns=["msg_seq", "t", "product_id"]).dropna()
    fired = []
    for _, group in df.sort_values(["t", "msg_seq"]).groupby("product_id", sort=False):
        last = None
        for seq, t in zip(group["msg_seq"], group["t"]):
            if last is None or t >= last + gap_micros:
                fired.append(int(seq))
                last = t
    return sorted(fired)

"""Near duplicates whose signatures agree less than their texts."""

import numpy as np
import pyarrow as pa

from tenderlake.llm import near_dedup


def test_pairs_at_the_threshold_are_found_whatever_their_signatures(spark):
    # Made-up texts: the two of each pair share 60 of their 80 shingles.
    texts = []
    for k in range(3_000):
        common = [f"p{k}x{j}" for j in range(64)]
        texts += [" ".join([*common, *(f"{side}{k}x{j}" for j in range(10))]) for side in "ab"]
    made = near_dedup._signatures(pa.array(texts), 5)["minwise"].flatten().to_numpy().reshape(-1, 2, near_dedup.SIGNATURE)
    unlikely = np.flatnonzero((made[:, 0] == made[:, 1]).sum(1) < 38)
    assert len(unlikely)
    rows = [(2 * int(k) + side, texts[2 * k + side]) for k in unlikely for side in (0, 1)]
    found = near_dedup.group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k - k % 2 for k, _ in rows}

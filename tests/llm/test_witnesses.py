import numpy as np
import pytest
from pyspark.sql import functions as F

from weirhouse.llm.shingles import SimilarityConfig
from weirhouse.llm.witnesses import SignatureScheme


def hashes(count, seed=0):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


@pytest.mark.parametrize("threshold", [1, 0.97, 0.9, 0.8, 0.79, 0.5, 0.2])
def test_sets_at_similarity_threshold_share_enough_signatures(spark, threshold):
    similarity = SimilarityConfig(threshold=threshold)
    scheme = SignatureScheme(similarity)
    radius = similarity.radius
    bounds = spark.range(1, 6000).select("id", scheme.most_lacking(F.col("id")))
    max_unmatched = dict(bounds.collect())
    for overlap in range(1, 1100):
        # Each consecutive hash alters a different partition among those selected first as signatures.
        differing = np.arange(1, overlap * radius // (1 - radius) + 1)
        common = hashes(overlap, overlap) % 2**62
        for split_idx in (0, len(differing) // 2):
            pair = [
                np.sort(np.append(common, extra))
                for extra in np.split(differing, [split_idx])
            ]
            signature_sets = [set(scheme.of(shingles).tolist()) for shingles in pair]
            shared = signature_sets[0] & signature_sets[1]
            for shingles, signatures in zip(pair, signature_sets):
                assert (
                    len(signatures - shared)
                    <= max_unmatched[len(shingles)]
                    < len(signatures)
                )


def test_high_threshold_needs_few_signatures():
    scheme = SignatureScheme(SimilarityConfig(threshold=0.9))
    assert len(scheme.of(np.sort(hashes(1000)))) < 150
    assert len(scheme.of(hashes(0))) == 0

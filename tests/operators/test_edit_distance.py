from random import Random

import pytest

from tests.helpers import assert_same_rows, brute_force_similar_pairs, create_df
from touchline.operators import edit_distance


@pytest.mark.parametrize(
    "pairs_per_member", [1_000_000, 1], ids=["cut once", "cut to the end"]
)
def test_edit_distance_join_matches_brute_force(spark, monkeypatch, pairs_per_member):
    monkeypatch.setattr(edit_distance, "_PAIRS_PER_MEMBER", pairs_per_member)
    rng = Random(6)

    def generate_names():
        stems = ("".join(rng.choices("ab𝔠é", k=rng.randrange(7))) for _ in range(90))
        variants = (
            [s, f"{s} wanderers", f"real {s}", f"{s[:2]}-on-{s[2:]}"] for s in stems
        )
        return set(map(rng.choice, variants))

    probes = generate_names()
    targets = generate_names()
    result_df = edit_distance.edit_distance_join(
        create_df(spark, "probe string", [(name,) for name in [*probes, None]]),
        create_df(spark, "target string", [(name,) for name in targets]),
        limit=2,
    )
    assert_same_rows(result_df, brute_force_similar_pairs(probes, targets, limit=2))

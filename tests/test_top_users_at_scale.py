"""Test selecting the top user per genre when the user totals are too large for one partition."""

from playlens.plans import playtime
from tests import test_playtime_at_scale
from tests.support import collect_sorted_tuples
from tests.test_playtime_at_scale import max_partition_rows

libraries = test_playtime_at_scale.libraries


def test_user_totals_have_bounded_partition_size(libraries, monkeypatch):
    sizes, keep_first = [], playtime.keep_first
    monkeypatch.setattr(
        playtime,
        "keep_first",
        lambda df, *args: sizes.append(max_partition_rows(df)) or keep_first(df, *args),
    )
    assert collect_sorted_tuples(playtime.top_user_by_genre(*libraries)) == [
        (genre, "2999", 2010, 5998) for genre in "ABC"
    ]
    assert max(sizes) <= 3 * 200

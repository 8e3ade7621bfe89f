"""Stored SQL with bound parameters."""

import pytest

from gaffer.plans import templated as TQ

from tests import plain


def test_points_in_range_match_plain(spark, odd):
    got = {(r["season"], r["element"]): (r["points"], r["appearances"])
           for r in TQ.templated_query(spark, odd, params={"start_event": 3, "end_event": 6}).collect()}
    exp = {}
    for (season, el), d in plain.newest_valid_summaries(odd).items():
        items = [h for h in d["history"] if plain.to_num(h.get("round"), int) is not None
                 and 3 <= plain.to_num(h["round"], int) <= 6]
        if items:
            pts = [plain.to_num(h.get("total_points"), int) for h in items]
            exp[(season, el)] = (sum(p for p in pts if p is not None),
                                 sum(1 for h in items if (plain.to_num(h.get("minutes"), int) or 0) > 0))
    assert got == exp


def test_parameters_are_bound_not_spliced(spark, odd):
    # A value that would change the statement if it were pasted into the text.
    with pytest.raises(Exception):
        TQ.templated_query(spark, odd, params={"start_event": "1 OR 1=1", "end_event": 38}).collect()

"""Game-state operators against plain-Python parsing of the same payloads."""

from gaffer.functions.names import safe_name_py
from gaffer.operators import gamestate as G

from tests import plain


def test_current_event_matches_plain(spark, odd):
    got = {plain.naive(r["fetched_at"]): (r["season"], r["current_event"]) for r in G.current_event(spark, odd).collect()}
    exp = {t: (s, plain.current_event(d["events"])) for t, (s, d) in plain.bootstrap_payloads(odd).items()}
    assert got == exp


def test_calendar_and_ids(spark, sf001):
    payloads = plain.bootstrap_payloads(sf001)
    cal = G.scan_calendar(spark, sf001).collect()
    assert len(cal) == sum(len(d["events"]) for _, d in payloads.values())
    for r in cal:
        _, d = payloads[plain.naive(r["fetched_at"])]
        e = d["events"][r["position"]]
        assert e["id"] == r["event_id"] and e.get("is_current") == r["is_current"]
        assert plain.ts(e["deadline_time"]) == plain.naive(r["deadline_time"])
    ids = G.list_player_ids(spark, sf001).collect()
    assert len(ids) == sum(len(d["elements"]) for _, d in payloads.values())


def test_deadline_soon(spark, sf001):
    from datetime import timedelta
    for r in G.deadline_soon(spark, sf001).collect():
        _, d = plain.bootstrap_payloads(sf001)[plain.naive(r["fetched_at"])]
        nxt = [e for e in d["events"] if e.get("is_next") is True]
        if not nxt:
            assert r["next_event"] is None and r["deadline_soon"] is None
        else:
            assert r["next_event"] == nxt[0]["id"]
            soon = plain.ts(nxt[0]["deadline_time"]) < plain.naive(r["fetched_at"]) + timedelta(hours=24)
            assert r["deadline_soon"] == soon


def test_latest_snapshot_keeps_every_player(spark, odd):
    got = {(r["season"], r["element"]): r["now_cost"] for r in G.latest_snapshot(spark, odd).collect()}
    exp = {}
    for season in {s for s, _ in plain.bootstrap_payloads(odd, strict=True).values()}:
        for el, e in plain.latest_snapshots(odd, season).items():
            exp[(season, el)] = e["now_cost"]
    assert got == exp


def test_snapshot_columns_are_typed(spark, odd):
    df = G.snapshots(spark, odd)
    assert len(df.columns) == 56
    assert df.schema["form"].dataType.simpleString() == "double"
    assert df.schema["news_added"].dataType.simpleString() == "timestamp"


def test_safe_names_match_python_and_laws(spark, odd):
    rows = G.safe_names(spark, odd).collect()
    assert rows
    for r in rows:
        s = r["safe_web_name"]
        assert s == safe_name_py(r["web_name"])
        assert s.isascii() and s == s.lower()
        assert safe_name_py(s) == s
        assert safe_name_py(r["web_name"].upper()) == s or not r["web_name"].isascii()


def test_safe_name_examples():
    assert safe_name_py("Perišić") == "perisic"
    assert safe_name_py("Straße") == "strasse"
    assert safe_name_py("Ødegaard") == "odegaard"
    assert safe_name_py("Işık") == "isik"
    assert safe_name_py("Łukasz") == "lukasz"

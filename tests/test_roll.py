"""Roll maintenance: updates, removals, ordering, history and past states."""

from __future__ import annotations

from ballotbox import schemas
from ballotbox.operators import roll as roll_ops
from tests.builders import at, roll


def changes(spark, rows):
    """rows: (change_id, voter_id, op, changed_at, voter_name, email)."""
    full = [(cid, vid, op, ts, name, None, None, None, None, email, None, "gone" if op == "delete" else None)
            for cid, vid, op, ts, name, email in rows]
    return spark.createDataFrame(full, schemas.ROLL_CHANGE)


def test_updates_in_order_and_delete_ends_history(spark):
    base = roll(spark, ["a", "b", "c"])
    ch = changes(spark, [
        (2, "a", "update", at(9), "A2", None),
        (1, "a", "update", at(9), "A1", "a@x"),
        (3, "b", "delete", at(8), None, None),
        (4, "b", "update", at(10), "B late", None),
        (5, "zz", "update", at(9), "ghost", None),
        (6, "c", None, at(9), "no op", None),
        (2, "a", "update", at(9), "A2", None),
    ])
    after = {r.voter_id: (r.voter_name, r.email) for r in roll_ops.apply_roll_changes(base, ch).collect()}
    assert after == {"a": ("A2", "a@x"), "c": ("Voter c", "e")}
    again = roll_ops.apply_roll_changes(roll_ops.apply_roll_changes(base, ch), ch)
    assert sorted(again.collect()) == sorted(roll_ops.apply_roll_changes(base, ch).collect())


def test_history_versions_and_as_of(spark):
    base = roll(spark, ["a", "b"])
    ch = changes(spark, [(1, "a", "update", at(9), "A1", None), (2, "a", "update", at(10), None, "new@x"),
                         (3, "b", "delete", at(11), None, None)])
    hist = {(r.voter_id, r.version): r for r in roll_ops.roll_history(base, ch).collect()}
    assert sorted(hist) == [("a", 0), ("a", 1), ("a", 2), ("b", 0)]
    assert hist[("a", 0)].valid_from is None and hist[("a", 0)].valid_to.hour == 9
    assert hist[("a", 2)].voter_name == "A1" and hist[("a", 2)].email == "new@x" and hist[("a", 2)].valid_to is None
    assert hist[("b", 0)].deleted is True and hist[("b", 0)].valid_to.hour == 11
    early = roll_ops.apply_roll_changes(base, ch, as_of="2026-11-03 09:30:00")
    assert {r.voter_id: r.voter_name for r in early.collect()} == {"a": "A1", "b": "Voter b"}
    before_all = roll_ops.apply_roll_changes(base, ch, as_of="2026-11-01 00:00:00")
    assert sorted(before_all.collect()) == sorted(base.collect())


def test_removed_voters_votes_are_reported(spark):
    from ballotbox.schemas import VOTE

    ledger = spark.createDataFrame([("a", "c1", at(9), 1), ("b", "c2", at(9), 1)], VOTE)
    ch = changes(spark, [(1, "b", "delete", at(12), None, None), (2, "b", "delete", at(13), None, None)])
    got = [(r.voter_id, r.removed_at.hour) for r in roll_ops.votes_from_removed_voters(ledger, roll(spark, ["a", "b"]), ch).collect()]
    assert got == [("b", 12)]


def _brute_history(base_rows, change_rows):
    """Versions computed one voter at a time in plain Python (for comparison)."""
    by_voter = {}
    for cid, vid, op, ts, name, email in sorted(set(change_rows), key=lambda r: (r[3], r[0])):
        if op is not None and vid in base_rows:
            by_voter.setdefault(vid, []).append((cid, op, ts, name, email))
    out = []
    for vid, (name0, email0) in base_rows.items():
        name, email, start, version = name0, email0, None, 0
        rows = []
        for cid, op, ts, new_name, new_email in by_voter.get(vid, []):
            if op == "delete":
                rows.append([vid, version, start, ts, True, name, email])
                break
            rows.append([vid, version, start, ts, False, name, email])
            name, email = new_name or name, new_email or email
            version, start = version + 1, ts
        else:
            rows.append([vid, version, start, None, False, name, email])
        out.extend(tuple(r) for r in rows)
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_history_of_a_busy_voter_is_split_across_blocks(spark):
    import datetime as dt

    base = roll(spark, ["busy", "calm", "gone"])
    start = at(6)
    rows = [(i, "busy", "update", start + dt.timedelta(seconds=i // 3), f"N{i}" if i % 4 else None,
             f"e{i}" if i % 7 == 0 else None) for i in range(1, 400)]
    rows += [(1000, "calm", "update", at(9), "Calm 2", None), (1001, "gone", "update", at(8), None, "g@x"),
             (1002, "gone", "delete", at(10), None, None), (1003, "gone", "update", at(11), "late", None)]
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = roll_ops.roll_history(base, changes(spark, rows)).select(
            "voter_id", "version", "valid_from", "valid_to", "deleted", "voter_name", "email").collect()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    expected = _brute_history({v: (f"Voter {v}", "e") for v in ["busy", "calm", "gone"]}, rows)

    def key(r):
        return (r[0], r[1], r[2] and r[2].timestamp(), r[3] and r[3].timestamp(), r[4], r[5], r[6])

    assert sorted(map(key, got)) == sorted(map(key, expected))
    assert max(r.version for r in got if r.voter_id == "busy") == 399

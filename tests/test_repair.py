"""States of earlier exports settled later, against a plain scan, and the files written for them."""

import json
import os
import re

import pytest

from outletlens.plans import jobs

OPEN = ("", "Unknown", None)


def _reply_state(reply):
    try:
        hits = json.loads(reply.body) if reply.http_status and reply.http_status < 400 else []
        address = hits[0]["address"]
        return address["state"] if address["country_code"] == "in" else None
    except (ValueError, KeyError, IndexError, TypeError):
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_open_states_match_a_plain_scan_and_files_are_complete(spark, data_dir, tmp_path, folder):
    root = os.path.join(data_dir, folder)
    read = lambda name, order: spark.read.parquet(f"{root}/{name}.parquet").orderBy(order).collect()
    exports, terms = read("directory_exports", "row_id"), [r.term for r in read("state_terms", "priority")]
    replies, dealers = {}, {}
    for r in read("geocoder_replies", "response_seq"):
        if (state := _reply_state(r)) not in OPEN:
            replies[r.query] = state
    for r in sorted(exports, key=lambda r: (r.run_date, r.row_id)):
        if r.state not in OPEN:
            dealers[r.source, r.showroom_name, r.address] = r.state
    want = {}
    for r in exports:
        if r.state in OPEN:
            pin = re.search(r"\b\d{6}\b", r.address)
            steps = {"address": next((t for t in terms if re.search(rf"\b{re.escape(t)}\b", r.address, re.I)), None),
                     "same_dealer": dealers.get((r.source, r.showroom_name, r.address)),
                     "city_lookup": None if r.city in OPEN else replies.get(f"{r.city}, India"),
                     "pin_lookup": replies.get(pin and pin[0])}
            want[r.row_id] = next(((state, step) for step, state in steps.items() if state), ("Unknown", "none"))
    out = str(tmp_path / "files")
    got = {r.row_id: (r.new_state, r.found_by) for r in jobs.repair_unknown_exports(spark, root, out).collect()}
    assert want and got == want

    touched = {r.file_name for r in exports if want.get(r.row_id, ("Unknown",))[0] != "Unknown"}
    written = [d.removeprefix("file_name=") for d in os.listdir(out) if d.startswith("file_name=")]
    assert set(written) == touched
    for name in sorted(touched)[:3]:
        rows = spark.read.csv(f"{out}/file_name={name}", header=True, multiLine=True, escape='"').collect()
        now = sorted((r.row_no, r.row_id, want.get(r.row_id, (r.state,))[0]) for r in exports if r.file_name == name)
        assert [r.State for r in rows] == [state for *_, state in now] and len(rows) == len(now)

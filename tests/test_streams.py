"""Each stream equals its batch twin, also when files arrive late and the
stream is stopped and restarted between files."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import bundle, day
from tests.compare import spark_rows
from tests.sequential_checkout import load, run as sequential_run
from tillroll.plans import streams
from tillroll.sources.schemas import ALL_TABLES
from tillroll.sources.tables import load_tables
from tillroll.streaming import campaign_tracking, checkout, daily_revenue, published_batches


def _split(src: Path, dest: Path, table: str, parts: int, sort_desc: str | None = None,
           sort_asc: str | None = None) -> list[Path]:
    """Write ``table`` as ``parts`` files, optionally newest rows first so
    older rows arrive late, or in ascending order of a column."""
    data = pq.read_table(src / f"{table}.parquet")
    if sort_desc:
        data = data.sort_by([(sort_desc, "descending")])
    if sort_asc:
        data = data.sort_by([(sort_asc, "ascending")])
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        f = dest / f"{table}-{i:03d}.parquet"
        pq.write_table(data.slice(i * step, step), f)
        files.append(f)
    return files


def test_daily_revenue_survives_late_files_and_restart(spark, sf_small, tmp_path):
    staged, live = tmp_path / "staged", tmp_path / "live"
    staged.mkdir()
    live.mkdir()
    files = _split(Path(sf_small), staged, "invoices", 6, sort_desc="timestamp")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for f in files[:3]:
        shutil.copy(f, live / f.name)
    daily_revenue.run(spark, str(live), out, ck, files_per_batch=1)
    for f in files[3:]:
        shutil.copy(f, live / f.name)
    result = daily_revenue.run(spark, str(live), out, ck, files_per_batch=1)
    batch = daily_revenue.daily_revenue(spark.read.parquet(f"{sf_small}/invoices.parquet"))
    assert spark_rows(result) == spark_rows(batch)
    assert len(published_batches(spark, out)) == 6


def test_campaign_tracking_equals_batch(spark, sf_small, tmp_path):
    live = tmp_path / "live"
    live.mkdir()
    _split(Path(sf_small), live, "promo_visits", 3, sort_desc="ts")
    _split(Path(sf_small), live, "invoices", 3)
    t = load_tables(spark, sf_small)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = campaign_tracking.start(spark, str(live), t.campaigns, t.campaign_invitees, out, ck, files_per_batch=1)
    q.awaitTermination()
    streamed = campaign_tracking.current(spark, out)
    batch = campaign_tracking.tracking_state(
        campaign_tracking.tracking_events(t.promo_visits, t.invoices, t.campaigns, t.campaign_invitees)
    )
    assert spark_rows(streamed) == spark_rows(batch)


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_stream_checkout_serves_in_arrival_order(spark, request, where, tmp_path):
    sf_small = request.getfixturevalue(where)
    live = tmp_path / "live"
    live.mkdir()
    # Requests arrive in request_id order, as the feed records them.
    files = _split(Path(sf_small), tmp_path, "checkout_requests", 3, sort_asc="request_id")
    state, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    base = load_tables(spark, sf_small)
    shutil.copy(files[0], live / files[0].name)
    checkout.run(spark, str(live), base, state, ck, files_per_batch=1)
    for f in files[1:]:
        shutil.copy(f, live / f.name)
    got = {r.request_id: (r.verdict, r.amount) for r in checkout.run(spark, str(live), base, state, ck, files_per_batch=1).collect()}
    data = load(sf_small)
    arrival = sorted(data["checkout_requests"], key=lambda r: r[0])
    data["checkout_requests"] = [tuple(r) for r in arrival]
    want = sequential_run(data, order="arrival")
    assert len(got) == len(want)
    diffs = {k: (got[k], want[k][1:]) for k in want if got[k] != want[k][1:]}
    assert not diffs, list(diffs.items())[:5]


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_stream_checkout_serves_file_by_file(spark, tmp_path, files_per_batch):
    """Later files hold lower ids; however files are grouped, earlier ones are served first."""
    base = bundle(
        spark, merchants=[dict(id=1)], stores=[dict(id=1, user_id=1, name="s")],
        products=[dict(id=1, user_id=1, location_id=1, name="p", stock=3, price=2)],
    )
    live = tmp_path / "live"
    live.mkdir()
    # The last file repeats two earlier requests, one of them refused.
    for number, ids in enumerate([[10, 12], [5, 11], [1, 5, 12], [3]]):
        rows = [dict(request_id=i, ts=day(-i), channel="till", user_id=1, location_id=1, items=[(1, 1)]) for i in ids]
        part = bundle(spark, checkout_requests=rows).checkout_requests.coalesce(1)
        part.write.parquet(str(tmp_path / f"{number}"))
        file = next((tmp_path / f"{number}").glob("part-*"))
        target = live / f"checkout_requests-{9 - number}.parquet"
        shutil.copy(file, target)
        os.utime(target, (1_700_000_000 + number, 1_700_000_000 + number))
    out = checkout.run(
        spark, str(live), base, str(tmp_path / "state"), str(tmp_path / "ck"), files_per_batch=files_per_batch
    )
    assert {r.request_id: r.verdict for r in out.collect()} == {
        10: "accepted", 12: "accepted", 5: "accepted", 11: "no_stock", 1: "no_stock", 3: "no_stock"}
    assert out.count() == 6


def test_stream_jobs_resume_where_they_stopped(spark, sf_small, tmp_path, monkeypatch):
    """Each job, started again after new files came, reads only those and ends like one pass over all."""
    monkeypatch.setattr(checkout, "COMPACT_EVERY", 2)
    streamed = {"invoices": "id", "promo_visits": "request_id", "checkout_requests": "request_id"}
    later = []
    for name in ALL_TABLES:
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        if name in streamed:
            files = _split(Path(sf_small), tmp_path, name, 3, sort_asc=streamed[name])
            shutil.copy(files[0], folder)
            later.append([(f, folder) for f in files[1:]])
        else:
            shutil.copy(f"{sf_small}/{name}.parquet", folder)
    root = str(tmp_path)
    jobs = {
        "stream_daily_revenue": (streams.stream_daily_revenue_job, "out"),
        "stream_campaign_tracking": (streams.stream_campaign_tracking_job, "out"),
        "stream_checkout": (streams.stream_checkout_job, "state"),
    }
    for part in range(3):
        results = {name: spark_rows(job(spark, root)) for name, (job, _) in jobs.items()}
        for name, (_, out) in jobs.items():
            batches = published_batches(spark, f"{streams.stream_dir(spark, name, root)}/{out}")
            assert len(batches) == part + 1, name
        for files in later if part < 2 else []:
            shutil.copy(*files[part])
    t = load_tables(spark, root)
    assert results["stream_daily_revenue"] == spark_rows(daily_revenue.daily_revenue(t.invoices))
    events = campaign_tracking.tracking_events(t.promo_visits, t.invoices, t.campaigns, t.campaign_invitees)
    assert results["stream_campaign_tracking"] == spark_rows(campaign_tracking.tracking_state(events))
    data = load(sf_small)
    data["checkout_requests"] = sorted(data["checkout_requests"], key=lambda r: r[0])
    want = {k: v[1:] for k, v in sequential_run(data, order="arrival").items()}
    verdicts = checkout.verdicts(spark, f"{streams.stream_dir(spark, 'stream_checkout', root)}/state").collect()
    assert len(verdicts) == len(want)
    assert {r.request_id: (r.verdict, r.amount) for r in verdicts} == want

"""Archive expansion: codecs, member kinds, damaged archives, profile and errors."""

import bz2
import collections
import gzip
import io
import lzma
import tarfile

import pytest

from doclake.operators import archives as AR
from doclake.sources import archives as A


def make_tar(members, compression=""):
    """``members``: list of (name, bytes | 'dir' | 'symlink')."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            if data == "dir":
                info.type = tarfile.DIRTYPE
                tar.addfile(info)
            elif data == "symlink":
                info.type = tarfile.SYMTYPE
                info.linkname = "batch0/a.xml"
                tar.addfile(info)
            else:
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
    raw = buf.getvalue()
    return {"": raw, "gz": gzip.compress(raw), "bz2": bz2.compress(raw), "xz": lzma.compress(raw)}[compression]


MEMBERS = [
    ("batch0", "dir"),
    ("batch0/EP2019010000001.xml", "<questel-patent-document id='1'/>".encode()),
    ("batch0/link.xml", "symlink"),
    ("batch0/README.txt", b"Delivery notes\n"),
    ("batch0/empty.xml", b""),
    ("Error", b"not an error row"),
    # Made-up invalid UTF-8 bytes for the undecodable case.
    ("batch0/bad.xml", b"<a>\xff\xfe</a>"),
    ("batch0/Säure.xml", "<a>é</a>".encode()),
]


def archive_rows(spark):
    good = make_tar(MEMBERS, "gz")
    truncated = make_tar([("m1.xml", b"x" * 600), ("m2.xml", b"y" * 5000), ("m3.xml", b"z" * 9000)])[:2600]
    rows = [
        ("dbfs:/mnt/p/inbox/epapat_2019wk02_back_1_2.tgz", good),
        ("dbfs:/mnt/p/inbox/plain.tar", make_tar(MEMBERS[:2], "")),
        ("dbfs:/mnt/p/inbox/b.tar.bz2", make_tar(MEMBERS[:2], "bz2")),
        ("dbfs:/mnt/p/inbox/x.tar.xz", make_tar(MEMBERS[:2], "xz")),
        ("dbfs:/mnt/p/inbox/truncated.tar", truncated),
        ("dbfs:/mnt/p/inbox/not_an_archive.tgz", b"this is plain text, not a tar archive" * 20),
        ("dbfs:/mnt/p/inbox/zero.tgz", b""),
        ("/dbfs/mnt/p/with space/ok.tgz", make_tar(MEMBERS[:2], "gz")),
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def test_expand_members_errors_and_paths(spark):
    got = collections.Counter(tuple(r) for r in A.expand_archives(archive_rows(spark)).collect())
    p = "/dbfs/mnt/p/inbox/"
    expected = collections.Counter(
        {
            (p + "epapat_2019wk02_back_1_2.tgz", "batch0/EP2019010000001.xml", "<questel-patent-document id='1'/>", None): 1,
            (p + "epapat_2019wk02_back_1_2.tgz", "batch0/README.txt", "Delivery notes\n", None): 1,
            (p + "epapat_2019wk02_back_1_2.tgz", "batch0/empty.xml", "", None): 1,
            (p + "epapat_2019wk02_back_1_2.tgz", "Error", "not an error row", None): 1,
            (p + "epapat_2019wk02_back_1_2.tgz", "batch0/bad.xml", None, "undecodable"): 1,
            (p + "epapat_2019wk02_back_1_2.tgz", "batch0/Säure.xml", "<a>é</a>", None): 1,
            (p + "plain.tar", "batch0/EP2019010000001.xml", "<questel-patent-document id='1'/>", None): 1,
            (p + "b.tar.bz2", "batch0/EP2019010000001.xml", "<questel-patent-document id='1'/>", None): 1,
            (p + "x.tar.xz", "batch0/EP2019010000001.xml", "<questel-patent-document id='1'/>", None): 1,
            (p + "truncated.tar", "m1.xml", "x" * 600, None): 1,
            (p + "truncated.tar", "Error", "", "archive_error"): 1,
            (p + "not_an_archive.tgz", "Error", "", "archive_error"): 1,
            (p + "zero.tgz", "Error", "", "archive_error"): 1,
            ("/dbfs/mnt/p/with space/ok.tgz", "batch0/EP2019010000001.xml", "<questel-patent-document id='1'/>", None): 1,
        }
    )
    assert got == expected


def test_member_profile(spark):
    rows = {r["path"]: r.asDict() for r in AR.member_profile(archive_rows(spark)).collect()}
    good = rows["dbfs:/mnt/p/inbox/epapat_2019wk02_back_1_2.tgz"]
    assert good["compression"] == "gzip"
    assert (good["members"], good["xml_members"], good["other_members"]) == (6, 4, 2)
    assert good["undecodable"] == 1 and good["failed"] is False
    assert rows["dbfs:/mnt/p/inbox/plain.tar"]["compression"] == "none"
    assert rows["dbfs:/mnt/p/inbox/b.tar.bz2"]["compression"] == "bzip2"
    assert rows["dbfs:/mnt/p/inbox/x.tar.xz"]["compression"] == "xz"
    assert rows["dbfs:/mnt/p/inbox/truncated.tar"]["compression"] == "none"
    assert rows["dbfs:/mnt/p/inbox/truncated.tar"]["failed"] is True
    assert rows["dbfs:/mnt/p/inbox/not_an_archive.tgz"]["compression"] is None
    assert rows["dbfs:/mnt/p/inbox/zero.tgz"]["compression"] is None
    assert rows["dbfs:/mnt/p/inbox/zero.tgz"]["members"] == 0


def test_archive_errors_and_undecodable(spark):
    errors = {r["path"]: r["members_read"] for r in AR.archive_errors(archive_rows(spark)).collect()}
    assert errors == {
        "dbfs:/mnt/p/inbox/truncated.tar": 1,
        "dbfs:/mnt/p/inbox/not_an_archive.tgz": 0,
        "dbfs:/mnt/p/inbox/zero.tgz": 0,
    }
    rows = A.bronze_rows(A.expand_raw(archive_rows(spark)), keep_path=True)
    bad = [tuple(r) for r in AR.undecodable_members(rows).collect()]
    assert bad == [("/dbfs/mnt/p/inbox/epapat_2019wk02_back_1_2.tgz", "batch0/bad.xml", 9)]


def test_binary_file_scan_round_trip(spark, workdir):
    import os

    os.makedirs(f"{workdir}/in")
    with open(f"{workdir}/in/a.tgz", "wb") as fh:
        fh.write(make_tar(MEMBERS[:2], "gz"))
    scanned = A.read_archive_files(spark, f"{workdir}/in", "*.tgz")
    rows = A.expand_archives(scanned).collect()
    assert [(r.filename, r.xml_value) for r in rows] == [
        ("batch0/EP2019010000001.xml", "<questel-patent-document id='1'/>")
    ]
    inventory = A.file_inventory(scanned)
    assert "content" not in inventory._jdf.queryExecution().executedPlan().toString()


def test_first_n_and_delivery_lag(spark):
    import datetime

    inv = spark.createDataFrame(
        [
            ("dbfs:/x/epapat_2019wk01_back_1_2.tgz", 1, datetime.datetime(2019, 1, 1, 23, 0)),
            ("dbfs:/x/epapat_2020wk53_back_1_2.tgz", 2, datetime.datetime(2021, 2, 1)),
            ("dbfs:/x/epapat_2019wk53_back_1_2.tgz", 3, datetime.datetime(2020, 1, 1)),
            ("dbfs:/x/backfile.tgz", 4, datetime.datetime(2020, 1, 1)),
        ],
        "path string, length bigint, modification_time timestamp",
    )
    first = [tuple(r) for r in A.first_n_archives(inv, 2).collect()]
    assert first == [(1, "dbfs:/x/backfile.tgz", 4), (2, "dbfs:/x/epapat_2019wk01_back_1_2.tgz", 1)]
    lag = {r.path: (r.week_start, r.lag_days, r.late) for r in AR.delivery_lag(inv).collect()}
    # ISO week 1 of 2019 starts on Monday 2018-12-31; 2020 has 53 ISO weeks, 2019 has 52.
    assert lag["dbfs:/x/epapat_2019wk01_back_1_2.tgz"] == (datetime.date(2018, 12, 31), 1, False)
    assert lag["dbfs:/x/epapat_2020wk53_back_1_2.tgz"] == (datetime.date(2020, 12, 28), 35, True)
    assert lag["dbfs:/x/epapat_2019wk53_back_1_2.tgz"] == (None, None, False)
    assert lag["dbfs:/x/backfile.tgz"] == (None, None, False)


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_resumable_ingest_is_exactly_once(spark, workdir, stop_after):
    from doclake.plans import bronze as B

    archives = archive_rows(spark)
    B.resumable_ingest(spark, archives, workdir, chunk_archives=3, stop_after_chunks=stop_after)
    B.resumable_ingest(spark, archives, workdir, chunk_archives=3)
    B.resumable_ingest(spark, archives, workdir, chunk_archives=3)
    got = collections.Counter(tuple(r) for r in B.bronze_of(spark, f"{workdir}/bronze", archives).collect())
    assert got == collections.Counter(tuple(r) for r in A.expand_archives(archives).collect())


def test_delivery_upsert_keeps_newest_in_any_order(spark, workdir):
    import datetime

    from doclake.plans import bronze as B

    old = make_tar([("batch0/a.xml", b"<a>old</a>"), ("batch0/gone.xml", b"<a/>")], "gz")
    new = make_tar([("batch0/a.xml", b"<a>new</a>"), ("batch0/added.xml", b"<b/>")], "gz")
    rows = [
        ("dbfs:/m/inbox/epapat_2019wk20_back_1_2.tgz", datetime.datetime(2019, 5, 14), old),
        ("dbfs:/m/redelivered/epapat_2019wk20_back_1_2.tgz", datetime.datetime(2019, 6, 9), new),
    ]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, content binary")
    for order in ([1, 0, 1], [0, 1, 0]):
        location = f"{workdir}/o{order[0]}"
        for i in order:
            B.upsert_deliveries(spark, df.where(df.path == rows[i][0]), location)
        got = sorted((r.filename, r.xml_value) for r in B.delivered_bronze(spark, location).collect())
        assert got == [("batch0/a.xml", "<a>new</a>"), ("batch0/added.xml", "<b/>")]


def test_pack_then_expand_round_trip(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    names = st.text(alphabet="abcdefgh0123456789_-", min_size=1, max_size=12).map(lambda s: f"batch0/{s}.xml")
    member = st.tuples(names, st.binary(max_size=300))
    codecs = st.sampled_from(["", "gz", "bz2", "xz"])

    @settings(max_examples=12, deadline=None)
    @given(st.lists(member, max_size=6, unique_by=lambda m: m[0]), codecs)
    def check(members, codec):
        content = make_tar(members, codec)
        df = spark.createDataFrame([("dbfs:/p/a.tar", content)], "path string, content binary")
        got = [(r.filename, r.xml_value, r.error) for r in A.expand_archives(df).collect()]
        expected = []
        for name, data in members:
            try:
                expected.append((name, data.decode("utf-8"), None))
            except UnicodeDecodeError:
                expected.append((name, None, "undecodable"))
        assert sorted(got, key=str) == sorted(expected, key=str)

    check()


def tar_of(names, codec=""):
    """A made-up archive with one small member for each name."""
    import io
    import tarfile

    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode=f"w:{codec}", encoding="utf-8", errors="surrogateescape", format=tarfile.GNU_FORMAT) as tar:
        for i, name in enumerate(names):
            info = tarfile.TarInfo(name)
            info.size = 600
            tar.addfile(info, io.BytesIO(bytes([65 + i]) * 600))
    return out.getvalue()


def test_every_cut_or_damaged_archive_reports_an_error():
    import gzip

    from doclake.sources.tar_reader import iter_members

    plain = tar_of(["a", "b", "c"])
    members = 3 * (512 + 1024)
    for cut in range(1, members + 1, 97):
        got = list(iter_members(plain[:cut]))
        assert [x[0] for x in got[:-1]] == ["a", "b", "c"][: len(got) - 1] and got[-1] == (None, None, -1), cut
    damaged = bytearray(plain)
    damaged[1536 + 10] ^= 255
    assert [x[0] for x in iter_members(bytes(damaged))] == ["a", None]
    for codec in ("gz", "bz2", "xz"):
        packed = tar_of(["a", "b"], codec)
        assert [x[0] for x in iter_members(packed)] == ["a", "b"]
        assert list(iter_members(packed[: len(packed) // 2]))[-1][0] is None
    wrong = bytearray(gzip.compress(plain))
    wrong[-6] ^= 1
    assert [x[0] for x in iter_members(bytes(wrong))] == ["a", "b", "c", None]
    joined = gzip.compress(plain[:2000]) + gzip.compress(plain[2000:])
    assert [x[0] for x in iter_members(joined)] == ["a", "b", "c"]
    assert [x[0] for x in iter_members(tar_of(["b\udcff", "c"]))] == ["b\\xff", "c"]


def test_a_newer_delivery_without_members_removes_the_older_rows(spark, workdir):
    import datetime

    from doclake.plans.bronze import delivered_bronze, upsert_deliveries

    def delivery(day, names):
        at = datetime.datetime(2024, 1, day)
        row = (f"dbfs:/in{day}/x.tar", at, bytearray(tar_of(names)))
        return spark.createDataFrame([row], "path string, modification_time timestamp, content binary")

    upsert_deliveries(spark, delivery(1, ["a", "b"]), f"{workdir}/t")
    assert delivered_bronze(spark, f"{workdir}/t").count() == 2
    upsert_deliveries(spark, delivery(2, []), f"{workdir}/t")
    assert delivered_bronze(spark, f"{workdir}/t").count() == 0


def read_with_tarfile(content):
    """Names of the members that ``tarfile`` reads completely, one after the other."""
    names = []
    try:
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:*") as tar:
            for info in tar:
                if len(tar.extractfile(info).read()) == info.size:
                    names.append(info.name)
    except (tarfile.TarError, EOFError, OSError, lzma.LZMAError):
        pass
    return names


@pytest.mark.parametrize("codec", ["gz", "bz2", "xz"])
def test_cut_archives_keep_every_complete_member(codec):
    import random

    from doclake.sources.tar_reader import iter_members

    chance = random.Random(7)
    sizes = [chance.choice([0, 700, 9_000, 150_000, 400_000]) for _ in range(12)]
    content = make_tar([(f"m{i}.xml", chance.randbytes(size)) for i, size in enumerate(sizes)], codec)
    most = 0
    for cut in range(0, len(content), len(content) // 40):
        got = [x[0] for x in iter_members(content[:cut], with_data=False)]
        assert got[-1] is None
        assert got[:-1] == read_with_tarfile(content[:cut]), cut
        most = max(most, len(got) - 1)
    assert most >= 6


def test_members_are_checked_without_leaving_the_reader():
    import pyarrow as pa

    from doclake.sources.tar_reader import expand_names_batches

    content = make_tar([("a.xml", "<ä/>".encode()), ("b.xml", b"\xff\xfe")], "gz")
    rows = [r for batch in expand_names_batches([pa.RecordBatch.from_pydict({"path": ["p"], "content": [content]})]) for r in batch.to_pylist()]
    members = [r for r in rows if r["record"] == "member"]
    assert [(r["filename"], r["content"], r["undecodable"]) for r in members] == [("a.xml", None, False), ("b.xml", None, True)]

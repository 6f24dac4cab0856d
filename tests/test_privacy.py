import pytest
from feedloom.plans import keys
from helpers import assert_same

# The public Fernet specification's example key and token; not a real secret.
SPEC_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
SPEC_TOKEN = ("gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64"
              "jVmpU4IwqDA==")


def _tamper(token: str, kind: str) -> str:
    import base64

    raw = bytearray(base64.urlsafe_b64decode(token))
    if kind == "byte":
        raw[30] ^= 1
    elif kind == "short":
        raw = raw[:-5]
    else:
        raw[0] = 0x81
    return base64.urlsafe_b64encode(bytes(raw)).decode()


def test_refresh_keeps_usable_keys(spark, sf001, scratch):
    out = keys.refresh_place_keys(spark, sf001, store=scratch)
    usable = {r.placeId: r.encryption_key for r in keys.classify_keys(
        spark.read.parquet(f"{sf001}/place_keys.parquet"), "placeId")[0].collect()}
    rows = out.collect()
    ids = [r.placeId for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        if not r.is_new:
            assert usable[r.placeId] == r.encryption_key
        assert len(r.encryption_key) == 44
    again = {r.placeId: (r.encryption_key, r.is_new) for r in keys.refresh_place_keys(spark, sf001, store=scratch).collect()}
    # A rerun keeps every key and makes none: conflicting ids stay quarantined.
    assert again == {r.placeId: (r.encryption_key, False) for r in rows}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_key_coverage_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(keys.key_coverage_audit(spark, folder), folder, keys.KEY_COVERAGE_AUDIT_SQL)


def test_generated_keys_are_stored_and_distinct(spark, sf001, scratch):
    import os

    path = os.path.join(scratch, "k")
    out = keys.generate_place_keys(spark, sf001, store=path)
    rows = out.collect()
    assert len({r.placeId for r in rows}) == len(rows)
    assert len({r.encryption_key for r in rows}) == len(rows)
    assert all(len(r.encryption_key) == 44 and r.encryption_key.endswith("=") for r in rows)
    # Read twice, the stored keys are the same keys.
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, rows))
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "placeId,encryption_key"


def test_malformed_key_row_fails_without_showing_the_key(spark, scratch):
    import os

    import pytest

    from feedloom.sources.files import read_key_csv

    path = os.path.join(scratch, "keys.csv")
    with open(path, "w") as f:  # made-up keys
        f.write("placeId,encryption_key\n1,first\nnot a number,SECRETKEY,extra\n")
    with pytest.raises(Exception) as failure:
        read_key_csv(spark, path).collect()
    assert "malformed" in str(failure.value) and "SECRETKEY" not in str(failure.value)


def test_key_store_survives_a_stop_before_the_keys_are_committed(spark, sf001, scratch, monkeypatch):
    import os

    import pytest

    from feedloom.plans import keys

    store = os.path.join(scratch, "store")
    before = {r.placeId: r.encryption_key for r in keys.refresh_place_keys(spark, sf001, store).collect()}

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(keys, "write_key_csv", stop)
        with pytest.raises(RuntimeError):
            keys.refresh_place_keys(spark, sf001, store)
    assert {r.placeId: r.encryption_key for r in keys.refresh_place_keys(spark, sf001, store).collect()} == before

import pytest

from streamfold.plans import results, users


def test_duplicate_identities_on_made_up_profiles(spark, scratch_dir):
    import os
    import unicodedata

    import duckdb
    import pyarrow as pa
    import pyarrow.parquet as pq

    from .compare import normalized

    # Made-up profiles: one person under three ids (padding, case, decomposed form).
    emails = [" Zoë@X.com", unicodedata.normalize("NFD", "zoë@x.com"), "ZOË@x.com ", "solo@x.com", None, ""]
    cols = {c: [None] * len(emails) for c in users.USER_FIELDS}
    cols["id"] = [f"u{i}" for i in range(len(emails))]
    cols["email"] = emails
    pq.write_table(pa.table(cols), os.path.join(scratch_dir, "user_profiles.parquet"))
    got = users.user_duplicate_identities(spark, scratch_dir)
    rows = got.collect()
    assert [(r.email_key, r.ids, r.id_list) for r in rows] == [("zoë@x.com", 3, ["u0", "u1", "u2"])]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW user_profiles AS SELECT * FROM read_parquet('{scratch_dir}/user_profiles.parquet')")
    want = con.sql(users.USER_DUPLICATE_IDENTITIES_SQL).fetchall()
    assert normalized(rows) == normalized(want)

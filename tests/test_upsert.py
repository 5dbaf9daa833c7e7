"""The table of people does not depend on how its files arrive."""

from eventide.plans.upsert import people_upsert_job, upsert_people


def test_files_in_any_order(spark, tmp_path, odd_dir):
    files = spark.read.parquet(f"{odd_dir}/landing_files.parquet")
    people = {}
    for r in sorted(files.collect(), key=lambda r: (r.modificationTime, r.path)):
        lines = bytes(r.content).decode("utf-8", "replace").removeprefix("﻿").replace("\r\n", "\n").split("\n")
        header = [h.strip('"') for h in lines[0].split(";")]
        if not {"id", "name"} <= set(header):
            continue
        for line in filter(None, lines[1:]):
            fields, quoted = [""], False
            for c in line:
                quoted ^= c == '"'
                if c == ";" and not quoted:
                    fields.append("")
                elif c != '"':
                    fields[-1] += c
            row = dict(zip(header, (f or None for f in fields)))
            if row.get("id"):
                people[row["id"]] = (*(row.get(c) for c in ("name", "email", "age", "salary")), r.path)
    assert {r.id: tuple(r)[1:] for r in people_upsert_job(spark, odd_dir).collect()} == people
    late = files.where("length(path) % 2 = 0 or xxhash64(path) % 2 = 0")
    upsert_people(files.join(late.select("path"), "path", "left_anti"), str(tmp_path))
    rejects = None
    for part in (late, late):
        found = upsert_people(part, str(tmp_path))
        assert {r.id: tuple(r)[1:] for r in found.collect()} == people
        count = spark.read.parquet(f"{tmp_path}/rejects").count()
        assert rejects in (None, count)
        rejects = count

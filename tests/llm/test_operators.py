"""Each text operator against a brute-force version, an exact round trip or held-out accuracy.

All texts, secrets and personal data here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from closingbell.llm import (language_id, license_scan, personal_data, quality_votes, secret_scan,
                             sentencepiece_codec, simhash, source_mix, vector_index, warc)
from closingbell.llm.components import component_roots
from closingbell.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "a b", "The the THE the " * 40, "x\n\nx\n x\nx", "é ß 漢字 😀 \x00 ▁x  y ",
             "long" * 30_000, "a b c d e f g h i j " * 3_000]


def test_encoding_and_decoding_equal_the_library(spark):
    model = sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(3)
    texts = ODD_TEXTS + ["".join(draw.choices("abcdehinorst -_\n./é漢", k=60)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumn("ids", F.lit("replaced"))
    for row in sentencepiece_codec.tokenized(rows, model).collect():
        want = None if texts[row.n] is None else library.encode(texts[row.n])
        assert row.ids == want and row.decoded == (None if want is None else library.decode(want))


def _base_spans(text, patterns, accepted):
    found = [(m.start(), at, kind, m.end()) for at, (kind, pattern) in enumerate(patterns)
             for m in re.finditer(pattern, text) if accepted[kind](m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_equal_plain_patterns_and_weak_parts_need_each_other():
    patterns = [("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
                ("access", "AKIA[A-Z0-9]+"), ("hex", "[0-9a-f]+")]
    accepted = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    parts = ["token", "Secret", "api_key", "=", ":", " ", '"', "AKIA", "ABCDEFGHIJKLMNOPQ", "deadbeef01234567", "abc", "\n", "paſſword"]
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        assert [s[:3] for s in secret_scan.find_secrets(text) if s[3]] == _base_spans(text, patterns, accepted)
    kinds = lambda text: [s[0] for s in secret_scan.find_secrets(text)]
    assert kinds("user=bob at https://db.example.com/x") == []
    assert kinds("user=bob at https://db.example.com/x password=hunter2hunter2") == ["user", "endpoint", "assign"]
    assert kinds("user=bob\n\npassword=hunter2hunter2") == ["assign"]


def test_weak_parts_are_linked_across_their_whole_paragraph():
    access, key = "AKIA" + "ABCDEFGH12345678", "aB3" * 13 + "x"  # made up
    close, far = (f'{{"id": "{access}", {filler}"key": "{key}"}}' for filler in ("", '"size": 10, ' * 90))
    for text in (close, far, far.replace(", ", ",\n")):
        assert [(s[0], s[5]) for s in secret_scan.find_secrets(text)] == [("access", None), ("key", text.index(access))]
    assert secret_scan.find_secrets(close)[1][4] > secret_scan.find_secrets(far)[1][4] > 0
    for end in ("\n\n", "\r\n\r\n"):
        assert [s[0] for s in secret_scan.find_secrets(access + end + key)] == ["access"]


def test_an_address_does_not_complete_itself():
    digest, key = "0123456789abcdef" * 2, "aB3" * 13 + "x"  # made up
    kinds = lambda text: [s[0] for s in secret_scan.find_secrets(text)]
    assert kinds(f"see https://example.com/commit/{digest} there") == ["hex"]
    assert kinds(f"see https://example.com/{key} there") == []
    assert kinds(f"{digest} for https://example.com/commit/{digest}") == ["hex", "endpoint", "hex"]
    assert kinds(f"https://example.com/a {key}") == ["endpoint", "key"]


def test_personal_data_equals_plain_patterns_and_is_masked():
    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
                ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    accepted = {"email": bool, "ip": lambda m: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)), "phone": lambda m: 10 <= len(digits(m)) <= 15}
    parts = ["a", "b.", "@", "@x.com", "1", "12", "+1", " ", "-", ".", "(", "255", "4111111111111111", "%", "é", "\n"]
    draw = random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert [s[:3] for s in personal_data.find_personal_data(text) if s[3]] == _base_spans(text, patterns, accepted)
    assert personal_data.mask("iban GB82 WEST 1234 5698 7654 32, call 555 123-4567, x@y.org") == "iban [IBAN], call [LOCAL_PHONE], [EMAIL]"
    assert personal_data.mask("GB82 WEST 1234 5698 7654 33 and 555 123-4567") == "GB82 WEST 1234 5698 7654 33 and 555 123-4567"


def test_account_numbers_end_where_their_country_says():
    # Published sample numbers, not real accounts.
    samples = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32",
               "HU42 1177 3016 1111 1018 0000 0000", "PL61 1090 1014 0000 0712 1981 2874", "NO93 8601 1117 947"]
    for sample in samples + [s.replace(" ", "") for s in samples]:
        for after in ("", ".", " BIC GEBABEBB", " 2024", " 1234 5678", " EUR 100", " and", " " + samples[0]):
            want = "[IBAN]" + (" [IBAN]" if after.endswith(samples[0]) else after)
            assert personal_data.mask("REF AB12 CDEF " + sample + after) == "REF AB12 CDEF " + want
    assert personal_data.mask("BE68 5390 0754 7035 BIC") == "BE68 5390 0754 7035 BIC"


def test_quality_measures_equal_a_plain_count(spark):
    def plain(text):
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {i + step for i, w in enumerate(windows) if times[w] > 1 for step in range(8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered))

    texts = ODD_TEXTS + ["#a | b < c " * 9, "a b c d e f g h x a b c d e f g h y b c d e f g h x"]
    rows = quality_votes.measured(spark.createDataFrame(list(enumerate(texts)), "n int, text string")).collect()
    assert all(tuple(row.measures)[:5] == plain(texts[row.n]) for row in rows)


def test_votes_tell_junk_of_different_kinds_from_prose(spark):
    draw = random.Random(4)
    prose = lambda n: " ".join("".join(draw.choices("aeinorst", k=draw.randint(3, 7))) for _ in range(n))
    rows = [("good", prose(60)) for _ in range(300)]
    rows += [("bad", prose(60).replace(" ", "### ")) for _ in range(20)] + [("bad", prose(60).upper()) for _ in range(20)]
    rows += [("bad", " ".join(w for w in prose(15).split() for _ in range(4))) for _ in range(20)]
    kept = quality_votes.good_documents(spark.createDataFrame(rows, "measures string, text string"))
    assert {r.measures: r["count"] for r in kept.groupBy("measures").count().collect()} == {"good": 300}


def test_clean_documents_are_kept_where_one_rule_errs(spark):
    draw = random.Random(11)
    prose = lambda n, low=3, high=7: " ".join("".join(draw.choices("aeinorst", k=draw.randint(low, high))) for _ in range(n))
    capitals = lambda text: "".join(c.upper() if i % 5 < 2 else c for i, c in enumerate(text))
    rows = [("prose", prose(60)) for _ in range(300)] + [("junk", prose(60).replace(" ", "### ")) for _ in range(20)]
    rows += [("refrain", "\n".join([prose(9) for _ in range(60)] + ["la la li"] * 7)) for _ in range(20)]
    rows += [("few spaces", prose(60, 12, 20)) for _ in range(20)] + [("capitals", capitals(prose(60))) for _ in range(20)]
    kept = quality_votes.good_documents(spark.createDataFrame(rows, "measures string, text string"))
    assert {r.measures: r["count"] for r in kept.groupBy("measures").count().collect()} == {
        "prose": 300, "refrain": 20, "few spaces": 20, "capitals": 20}


def test_single_bad_votes_do_not_decide(spark):
    draw = random.Random(12)
    prose = lambda n: " ".join("".join(draw.choices("aeinorst", k=draw.randint(3, 7))) for _ in range(n))
    table = lambda: "\n".join(["| a | b |", "|---|---|"] + [f"| {prose(3)} | {prose(4)} |" for _ in range(12)])
    shouting = lambda: " ".join(w.upper() if i % 3 == 0 else w for i, w in enumerate(prose(60).split()))
    for share in (1, 10, 40):
        rows = [("prose", prose(60)) for _ in range(2_000)] + [("junk", prose(60).replace(" ", " | ")) for _ in range(150)]
        rows += [(name, make()) for name, make in (("table", table), ("shouting", shouting)) for _ in range(share)]
        rows += [("symbols", " ".join(w + "#" * (i % 4 == 0) for i, w in enumerate(prose(60).split()))) for _ in range(share)]
        kept = quality_votes.good_documents(spark.createDataFrame(rows, "measures string, text string"))
        assert {r.measures: r["count"] for r in kept.groupBy("measures").count().collect()} == {
            "prose": 2_000, "table": share, "shouting": share, "symbols": share}


def test_neighbours_are_found(spark):
    draw = np.random.default_rng(5)
    points = draw.normal(size=(3000, 16))
    points[7] = points[8] = points[0]
    vectors = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(vectors + odd, "id long, vector array<double>")
    found = vector_index.nearest(table, table.filter("id % 50 = 0"), centroids=16, at_least=500).toPandas()
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    hits = 0
    for query, own in found.groupby("query_id"):
        near = unit @ unit[query]
        near[query] = -2
        hits += len(set(np.lexsort((np.arange(3000), -near))[:5]) & set(own["vec_id"]))
        assert np.allclose(own["score"], near[own["vec_id"]]) and list(own["rank"]) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * 60
    assert list(found[found.query_id == 0].sort_values("rank")["vec_id"])[:2] == [7, 8]
    assert vector_index.nearest(table.limit(0), table).count() == 0


def _groups(count, pairs):
    group = list(range(count))
    for a, b in pairs:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_close_fingerprints_are_grouped_as_by_comparing_all(spark):
    draw = random.Random(6)
    prints = {0, -1}
    for size in (2, 5, 90):
        middle = draw.getrandbits(63)
        prints |= {middle ^ sum(1 << b for b in draw.sample(range(0, 64, 5), draw.randint(0, 3))) for _ in range(size)}
    prints = sorted(p - (1 << 64) if p >> 63 == 1 else p for p in prints)
    far = lambda a, b: ((a ^ b) % (1 << 64)).bit_count()
    want = _groups(len(prints), [(i, j) for i in range(len(prints)) for j in range(i) if far(prints[i], prints[j]) <= 2])
    table = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "doc_id long, fingerprint long")
    found = {r.fingerprint: r.component_id for r in simhash.near_duplicate_groups(table).collect()}
    assert [found[p] for p in prints] == want


def test_a_single_bucket_of_two_is_compared(spark):
    assert [side.tolist() for side in simhash.group_links([np.array([5, 4])], 2)] == [[4], [5]]
    table = spark.createDataFrame([(1, 5), (2, 4)], "doc_id long, fingerprint long")
    assert {r.component_id for r in simhash.near_duplicate_groups(table).collect()} == {1}


def test_component_roots_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)}


def test_sources_get_their_targets(spark):
    draw = random.Random(8)
    rows = [(i, draw.choice(["a", "b", "b", "b", "b", "c", None]), draw.choice([0, 5, 50, 400])) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = source_mix.mixed(table, source_mix.plan_mix(table)).collect()
    again = source_mix.mixed(table, source_mix.plan_mix(table)).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again)) and len(mixed) == len(rows)
    sizes, taken = Counter(), Counter()
    for row in mixed:
        sizes[row.source] += row["size"]
        taken[row.source] += row["size"] * row.copies
        assert 0 <= row.copies <= 3
    total = sum(sizes.values())
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(total)
    for row in mixed:
        assert row.target <= 3 * sizes[row.source] + 1e-6 and abs(taken[row.source] - row.target) <= 200


def test_whole_multiples_of_a_source_take_no_copy_more(spark):
    # 2 of 102 documents can give 3 times their words at most; a single source gives its own words once.
    hot = [(i, "b", 50) for i in range(100)] + [(200, "a", 30), (201, "a", 70)]
    for rows, want in ((hot, {"a": 3}), ([(i, "only", 10 + i) for i in range(40)], {"only": 1})):
        table = spark.createDataFrame(rows, "doc_id long, source string, size long")
        mixed = source_mix.mixed(table, source_mix.plan_mix(table)).collect()
        assert {(r.source, r.copies) for r in mixed if r.source in want} == set(want.items())


def test_archives_hold_every_page(spark):
    long = "<p>é" * 400
    pages = [(1, "http://a b\r\n", long), (2, None, long), (5, "http://x", long), (3, "u", None), (4, "u", ""), (6, "u", "short"), (7, "u", "short")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = warc.write_pages(table, scratch_path(spark, "warc"))
    rows = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert len(rows) == 7 and all(r.verified for r in rows.values())
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {1: 5, 2: 5}
    assert rows[5].payload.decode() == long and rows[1].payload_bytes == len(long.encode()) and rows[3].payload == b""
    record = bytearray(warc.gzip.decompress(warc.page_record(1, "u", b"some text", None, "2025-01-01T00:00:00Z")))
    record[record.index(b"some text")] = ord("S")  # deliberately damaged
    assert warc.read_record(bytes(record))[6] is False


def test_archives_are_read_in_parallel_past_damage_and_foreign_records(spark):
    text = "<p>" + "word " * 300
    pages = spark.range(24).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit(text), "id").alias("html"))
    archives = warc.write_pages(pages.repartition(12), scratch_path(spark, "warc"))
    assert archives.count() == 12
    read = warc.read_archives(archives)
    assert read.filter("verified").count() == 24 and read.rdd.getNumPartitions() == 12

    page = lambda i: warc.page_record(i, "u", text.encode(), None, "2025-01-01T00:00:00Z")
    info = warc.gzip.compress(b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n")
    foreign = warc.gzip.compress(b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 21\r\n\r\n"
                                 b"HTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n")
    broken = bytearray(page(2))
    broken[60:70] = b"\x00" * 10  # deliberately damaged
    path = scratch_path(spark, "mixed") + ".warc.gz"
    system, inside = warc._file_system(path)
    with system.open_output_stream(inside, compression=None) as out:
        out.write(info + page(1) + bytes(broken) + page(3) + foreign + warc.gzip.compress(b"no record") + page(4)[:-20])
    rows = warc.read_archives(spark.createDataFrame([(path,)], "path string")).collect()
    assert [(r.page_id, r.record_type, r.verified) for r in rows[:3]] == [(1, "response", True), (None, "damaged", False), (3, "response", True)]
    assert rows[3].payload == b"hi" and rows[3].verified
    assert {r.record_type for r in rows[4:]} == {"damaged"} and all(r.archive == path for r in rows)


def test_languages_of_held_out_and_mixed_texts(spark):
    draw = random.Random(9)
    letters = {"xx": "aeioulmn", "yy": "krtzgaeu"}
    text = lambda lang, n: " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(n))
    learned = spark.createDataFrame([(lang, text(lang, 80)) for lang in letters for _ in range(40)] + [(None, "a"), ("xx", None)],
                                    "lang string, text string")
    model = language_id.learn(learned)
    assert all(language_id.identify(text(lang, 30), model)[0] == lang for lang in letters for _ in range(50))
    main, share, languages = language_id.identify(text("xx", 90) + " " + text("yy", 30), model)
    assert main == "xx" and 0.6 < share < 0.9 and [lang for lang, _ in languages] == ["xx", "yy"]
    found = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(language_id.language(F.col("text"), model).alias("l"))
    assert [r.l.lang for r in found.collect()] == ["und"] * 3
    assert language_id.identify("abc", language_id.learn(learned.limit(0)))[0] == "und"


def test_whole_licences_are_recognised_in_any_form(spark):
    mit = license_scan.KNOWN["MIT"]
    texts = ["The MIT Licence\n\nCopyright (c) 2020 Some One\n\n" + mit.upper().replace("\n", "\r\n  "), mit.replace(" copy, ", " "),
             "© 2021 X\n" + license_scan.KNOWN["ISC"].replace(",", " ;"), None, "", "...", "Released under the MIT License."]
    found = license_scan.identified(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.license for r in found} == dict(enumerate(["MIT", None, "ISC", None, None, None, None]))


def test_long_licences_are_recognised(spark):
    texts = license_scan.license_texts()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(texts)
    rows = [(name, text.upper().replace("\n", "\r\n")) for name, text in texts.items()]
    rows += [("Apache-2.0", texts["Apache-2.0"].split("APPENDIX")[0]), (None, texts["GPL-3.0"][:-3000]),
             ("BSD-3-Clause", "BSD License\n\n" + texts["BSD-3-Clause"].replace("HOLDER OR", "OWNER OR"))]
    table = spark.createDataFrame([(str(i), *row) for i, row in enumerate(rows)], "doc_id string, want string, text string")
    found = {r.doc_id: r.license for r in license_scan.identified(table).collect()}
    assert [found[str(i)] for i in range(len(rows))] == [want for want, _ in rows]


def test_older_addresses_of_a_licence_are_known(spark):
    text = license_scan.license_texts()["GPL-2.0"]
    address = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
    older = [text.replace(address, a) for a in ("59 Temple Place, Suite 330, Boston, MA  02111-1307  USA", "675 Mass Ave, Cambridge, MA 02139, USA")]
    older.append(older[0].replace("Lesser General", "Library General"))
    assert len({*older, text}) == 4
    found = license_scan.identified(spark.createDataFrame(list(enumerate(older)), "doc_id long, text string")).collect()
    assert [r.license for r in found] == ["GPL-2.0"] * 3


def test_copyright_lines_with_a_name_are_left_out_but_wrapped_text_is_not(spark):
    lines = ["Copyright Some Company and contributors", "Copyright Jane Doe 2020", "  * Copyright: The Some Authors", "COPYRIGHT [yyyy] [name]"]
    rows = [(name, f"{line}\n\n{license_scan.KNOWN[name]}") for line in lines for name in ("MIT", "ISC")]
    for name, text in license_scan.license_texts().items():  # lines broken before each "copyright" inside the text
        rows.append((name, re.sub(r"(?i)(?<=[a-z,;] )(?<!name of )(copyright )(?!\(c\)|[0-9])", r"\n\1", text)))
    table = spark.createDataFrame([(str(i), *row) for i, row in enumerate(rows)], "doc_id string, want string, text string")
    found = {r.doc_id: r.license for r in license_scan.identified(table).collect()}
    assert [found[str(i)] for i in range(len(rows))] == [want for want, _ in rows]

"""The corpus reports against plain Python over the same documents.

All documents, credentials and contacts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlake.llm import reports

LICENSES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}


def made_up_documents() -> list[tuple[int, str | None, str | None, str | None]]:
    rng = random.Random(11)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    parts = [
        lambda: rng.choice(["the", "harbour", "Grün", "é", "light", "漢字", "\n", "count_total", "winter"]),
        lambda: f"{rng.choice(['password', 'API_KEY', 'token'])}{rng.choice(['=', ': ', ' = '])}{digits(rng.randint(3, 9))}ab",
        lambda: "AKIA" + "".join(rng.choices("ABCXYZ789", k=rng.randint(12, 20))),
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(20, 30))),
        lambda: f"u{digits(3)}@mail.example.{rng.choice(['com', 'org.', '-x'])}",
        lambda: ".".join(str(rng.randint(0, 300)) for _ in range(rng.randint(3, 6))),
        lambda: rng.choice(["4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111 7"]),
        lambda: f"+{digits(2)} ({digits(3)}) {digits(rng.randint(2, 8))}",
        lambda: rng.choice(["MIT License", "mit-license,", "the Apache license", "General Public License", "license"]),
    ]
    weights = [30, 1, 1, 1, 1, 1, 1, 1, 2]
    texts = [" ".join(make() for make in rng.choices(parts, weights, k=rng.randint(1, 120))) for _ in range(150)]
    texts += [None, None, "", " \n", texts[3], texts[4].replace(" ", "  "), "word " * 3000]
    return [(i * 3, t, rng.choice(["aa", "bb", None]), rng.choice(["web", "book", "ü", None])) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string") \
         .repartition(4).write.parquet(f"{folder}/documents.parquet")
    return folder, {i: t or "" for i, t, _, _ in rows}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def hex_digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_exact_duplicates(spark, corpus):
    folder, texts = corpus
    squeezed = {i: re.sub(r"[\x20\x09-\x0D]", "", t) for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in squeezed.items():
        groups[t].append((-len(texts[i]), i))
    found = by_id(reports.exact_duplicates(spark, folder))
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in found.items()} == {
        i: (min(groups[t])[1], len(groups[t]), min(groups[t])[1] == i, hex_digest(t)) for i, t in squeezed.items()}


def test_secrets(spark, corpus):
    folder, texts = corpus
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, r in by_id(reports.document_secrets(spark, folder)).items():
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(texts[i]) if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", texts[i]) if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", texts[i]) if len(m[0]) >= 24]
        base = [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)]
        counts = Counter(kind for _, _, kind, _ in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert r.base_sha256 == hex_digest(",".join(base)) and set(base) <= set(r.spans.split(","))


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def test_personal_data(spark, corpus):
    folder, texts = corpus
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15)]
    seen = Counter()
    for i, r in by_id(reports.document_personal_data(spark, folder)).items():
        base = [(kind, m.start(), m.end()) for kind, form, good in kinds for m in re.finditer(form, texts[i]) if good(m[0])]
        counts = Counter(kind for kind, _, _ in base)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[k] for k, _, _ in kinds)
        base = [f"{k}:{a}:{b}" for k, a, b in base]
        assert r.base_sha256 == hex_digest(",".join(base)) and set(base) <= set(r.spans.split(",")) | {""}
        seen += counts
    assert all(seen[kind] for kind, _, _ in kinds)


def test_fingerprints(spark, corpus):
    folder, texts = corpus
    found, ids = by_id(reports.document_fingerprints(spark, folder)), sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[following][:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(texts[i]), hex_digest(edited))
        assert (found[i].near_next == 1) == (found[i].fingerprint == found[following].fingerprint)
    assert all(found[i].fingerprint == found[j].fingerprint for i in ids for j in ids if texts[i] == texts[j])


def test_licenses(spark, corpus):
    folder, texts = corpus
    for i, r in by_id(reports.document_licenses(spark, folder)).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[i]))
        places = [(at, label) for label, phrase in LICENSES.items()
                  for at in range(len(words)) if words[at:at + len(phrase)] == phrase]
        ends = (min(places)[0], max(places)[0]) if places else (None, None)
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), *ends)
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_languages(spark, corpus):
    folder, texts = corpus
    for i, r in by_id(reports.document_languages(spark, folder)).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert r.lang_pred in (("aa", "bb") if any(map(str.isalpha, texts[i])) else ("und",))


def test_mixed_sources(spark, corpus):
    folder, texts = corpus
    found = by_id(reports.mixed_sources(spark, folder))
    source = {i: s for i, _, _, s in made_up_documents()}
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    whole, taken = Counter(), Counter()
    for i, r in found.items():
        assert r.size == sizes[i] and r.taken <= 2 * r.size
        whole[source[i]] += r.size
        taken[source[i]] += r.taken
    for i, r in found.items():
        assert r.source_size == whole[source[i]] and abs(taken[source[i]] - r.target) <= max(1, 0.02 * r.target)
    assert sum({source[i]: r.target for i, r in found.items()}.values()) == pytest.approx(1.5 * sum(sizes.values()))


def plain_ids(texts: dict[int, str], name: str, end_id: int) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, end_id], "<u4") for i, t in texts.items()}


@pytest.mark.parametrize("report, end_id", [(reports.packed_sequences, 0), (reports.fewest_sequences, 2)])
def test_packed_pieces(spark, corpus, report, end_id):
    folder, texts = corpus
    ids, pieces, sequences = plain_ids(texts, "byte_bpe_50k.json", end_id), defaultdict(int), defaultdict(list)
    for r in report(spark, folder).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        pieces[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces == {i: len(x) for i, x in ids.items()}
    for placed in map(sorted, sequences.values()):
        ends = np.cumsum([0, *(n for _, n in placed)]).tolist()
        assert [at for at, _ in placed] == ends[:-1] and ends[-1] <= 1024


def test_token_file_contents(spark, corpus):
    folder, texts = corpus
    ids, found, start = plain_ids(texts, "word_bpe_49k.json", 2), by_id(reports.token_file_contents(spark, folder)), 0
    for i in sorted(texts):
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids[i]), zlib.crc32(ids[i].tobytes()))
        start += len(ids[i])

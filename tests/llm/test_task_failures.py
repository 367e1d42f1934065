"""Check that every corpus operator returns the same result when its input tasks are retried.

All texts, conversation turns and addresses are synthetic.
"""

import random

import pytest

from feedpulse.llm import warc
from feedpulse.llm.chat_format import round_trip_digests
from feedpulse.llm.curriculum import (
    mix_sources,
    assign_schedules_round_robin,
    word_count,
)
from feedpulse.llm.decontamination import drop_contaminated
from feedpulse.llm.impact_search import build_index, quantize_embeddings, search
from feedpulse.llm.jaccard_join import jaccard_groups
from feedpulse.llm.jobs import SCHEDULES
from feedpulse.llm.language_id import identify_languages, train_identifier
from feedpulse.llm.licenses import scan_licenses
from feedpulse.llm.pii import redact, train_span_classifier
from feedpulse.llm.quality import score_quality, train_quality_model
from feedpulse.llm.tables import read
from feedpulse.workspace import output_folder
from tests.llm.support import replace_words, prose, write_corpus
from tests.support import assert_same_rows, fail_first_attempt


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    rng = random.Random(3)
    language_codes = ("ka", "sch")
    texts = [prose(n, 120, language_codes[n % 2]) for n in range(40)]
    texts += [
        texts[0],
        replace_words(texts[1], 1, 1),
        "Released under the MIT License. ko@example.com",
    ]
    indexed_texts = list(enumerate(texts))
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, text, language_codes[n % 2], f"s{n % 3}", len(text))
            for n, text in indexed_texts
        ],
        labels=[(n, n % 2, 0) for n, _ in indexed_texts],
        benchmark=[(0, " ".join(texts[5].split()[30:60]))],
        pages=[(n, f"https://example.com/{n}", text) for n, text in indexed_texts],
        conversations=[
            (n % 5, n, ("user", "assistant")[n % 2], text) for n, text in indexed_texts
        ],
        embeddings=[(n, [rng.gauss(0, 1) for _ in range(8)]) for n, _ in indexed_texts],
    )


def chats(table):
    return round_trip_digests(table("conversations"), piece_bytes=7000)


def archives(table):
    pages = table("pages")
    warc.write_archives(pages, output_dir := output_folder(pages.sparkSession))
    return warc.read_archives(pages.sparkSession, output_dir).drop(
        "archive", "offset", "frame_bytes"
    )


def languages(table):
    return identify_languages(table("documents"), train_identifier(table("documents")))


def mixing(table):
    docs = table("documents")
    return mix_sources(
        docs, assign_schedules_round_robin(docs, SCHEDULES), word_count("text")
    ).draws


def licenses(table):
    return scan_licenses(table("documents")).selectExpr("doc_id", "inline(licenses)")


def quality(table):
    docs = table("documents")
    return score_quality(docs, train_quality_model(docs, table("labels")))


def leaks(table):
    return drop_contaminated(table("documents"), table("benchmark"))


def near_copies(table):
    return jaccard_groups(table("documents"))


def nearest(table):
    vectors = quantize_embeddings(table("embeddings"))
    return search(build_index(vectors, shard_rows=20), vectors)


def personal_data(table):
    return redact(table("documents"), train_span_classifier(table("documents")))


SCAN_CASES = [languages, licenses, quality, leaks, personal_data]
SHUFFLE_CASES = [chats, archives, mixing, near_copies, nearest]


@pytest.mark.parametrize("job", SCAN_CASES + SHUFFLE_CASES)
def test_task_retries_do_not_change_results(spark, corpus_dir, job):
    baseline = job(lambda name: read(spark, corpus_dir, name)).toArrow()
    retried = job(
        lambda name: fail_first_attempt(read(spark, corpus_dir, name))
    ).toArrow()
    assert baseline.num_rows > 0
    assert_same_rows(retried, baseline)

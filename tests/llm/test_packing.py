import math
import pickle
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sorted_rows
from tillroll.llm import blocks, frames, packing, retrieval
from tillroll.llm.queries import vocabulary_file
from tillroll.llm.words import hash_strings, dictionary_encode_words, split_words
from tillroll.sources import folders

END, PAD = 2, 7


@pytest.fixture(scope="module")
def tokenizer_file():
    return vocabulary_file("word_bpe_49k.json")


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by ``key_col``, asserting that each group is contiguous in ``offset_col``."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


def ids_of(*pieces):
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


def test_pieces_reconstruct_documents_and_fill_sequences(spark, tokenizer_file):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 7 * seed) for seed in range(60))]
        )
    ]
    rows += [rows[30], (None, "no id"), (30, "reused id")]
    packed_df = packing.pack_documents(
        documents(spark, rows), tokenizer_file, END, 512, 60_000
    )
    pieces = packed_df.collect()

    encode = Tokenizer.from_file(tokenizer_file).encode
    encoded = [
        (doc_id, encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [(doc_id, len(ids) + 1, [*ids, END]) for doc_id, ids in encoded]
    reconstructed = [
        (group[0].doc_id, group[-1].doc_tokens, ids_of(*group))
        for group in group_contiguous_pieces(pieces, "row_id", "start").values()
    ]
    assert sorted_rows(reconstructed) == sorted_rows(expected)

    by_sequence = group_contiguous_pieces(pieces, "sequence_id", "offset")
    sequences = {
        sequence_id: ids_of(*group) for sequence_id, group in by_sequence.items()
    }
    assert max(map(len, sequences.values())) == 512
    assert sum(map(len, sequences.values())) > 0.95 * 512 * len(sequences)
    for row in packing.assemble_sequences(packed_df, PAD, 512).collect():
        assert ids_of(row)[: row.n_tokens] == sequences.pop(row.sequence_id)
    assert not sequences


def test_per_term_encoding_matches_full_text_encoding(tokenizer_file):
    rng = random.Random(1)
    fragments = [
        *"abSé İß漢😀.,!?'1-\n\xa0\u0301\x1c",
        " ",
        " ",
        "'s",
        "<|endoftext|>",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2000)]
    encoder = packing._TermEncoder(tokenizer_file)
    terms = packing._split_terms(pa.array(texts))
    ids, offsets = packing._token_ids(terms, encoder.ids_of(terms.vocabulary), END)
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [[*encoding.ids, END] for encoding in expected]


def test_pads_only_non_power_of_two_lengths(spark):
    token_bytes = (1).to_bytes(4, "little")
    pieces = [
        (0, 0, 1, token_bytes),
        (0, 1, 1, token_bytes),
        (1, 0, 3, token_bytes * 3),
    ]
    df = spark.createDataFrame(
        pieces, "sequence_id long, offset long, length long, ids binary"
    )
    rows = packing.assemble_sequences(df, PAD, 8).orderBy("sequence_id").collect()
    assert [ids_of(row) for row in rows] == [[1, 1], [1, 1, 1, *[PAD] * 5]]
    assert rows[0].piece_offsets == [0, 1]


def test_packing_groups_by_topic_and_separates_duplicates(spark, tokenizer_file):
    rng = random.Random(0)
    topics = [
        [name + letter for letter in "abcdefghijklmnop"]
        for name in ("cat", "sea", "tax")
    ]
    texts = [" ".join(rng.choices(topics[doc_id % 3], k=10)) for doc_id in range(300)]
    rows = [(doc_id, text) for doc_id, text in enumerate(texts) for _ in range(2)]
    pieces = packing.pack_documents(
        documents(spark, rows).coalesce(1), tokenizer_file, END, 128
    )
    sequences = group_contiguous_pieces(
        pieces.collect(), "sequence_id", "offset"
    ).values()
    sequence_doc_ids = [[piece.doc_id for piece in group] for group in sequences]
    assert (
        np.mean([len({doc_id % 3 for doc_id in ids}) == 1 for ids in sequence_doc_ids])
        > 0.9
    )
    assert np.mean([len(set(ids)) == len(ids) for ids in sequence_doc_ids]) > 0.95


def test_neighbours_are_ranked_by_bm25_score(spark):
    texts = [generate_text(seed, 30 + 3 * seed) for seed in range(25)]
    bags = [Counter(text.split()) for text in texts]
    idf = {
        word: math.log(26 / n)
        for word, n in Counter(w for bag in bags for w in bag).items()
    }

    def bm25_score(row_id):
        length_norm = 1.2 * (0.25 + 0.75 * bags[row_id].total() / 60)
        return sum(
            idf[w] * bags[row_id][w] * 2.2 / (bags[row_id][w] + length_norm)
            for w in bags[0]
        )

    words = split_words(pa.array(texts))
    idfs = np.array([*map(idf.get, words.vocabulary.to_pylist())])
    weighted_bags = retrieval.build_weighted_bags(
        words, hash_strings(words.vocabulary), idfs, 60
    )
    index = spark.createDataFrame(pa.table({"row_id": np.arange(25), **weighted_bags}))
    expected = sorted(filter(bm25_score, range(3, 25)), key=bm25_score, reverse=True)
    (hits,) = retrieval.search(
        index, np.array([0]), np.array([-1]), np.arange(25) >= 3, 1000
    )
    assert retrieval.hits_to_row_ids(hits).tolist() == expected
    (page,) = retrieval.search(index, np.array([0]), hits[4:5], np.arange(25) >= 3, 5)
    assert retrieval.hits_to_row_ids(page).tolist() == expected[5:10]


@pytest.mark.parametrize("copies", [1, 3])
def test_long_seeds_are_followed_by_top_ranked_neighbours(
    spark, tokenizer_file, copies
):
    texts = [generate_text(seed, 300 + 5 * seed).replace(".", "") for seed in range(40)]
    rows = [(doc_id, text) for doc_id, text in enumerate(texts) for _ in range(copies)]
    bags = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(word for doc_id, _ in rows for word in bags[doc_id])
    idf = {
        word: math.log1p((len(rows) - n + 0.5) / (n + 0.5))
        for word, n in doc_freqs.items()
    }
    mean_length = np.mean([bag.total() for bag in bags])

    def bm25_score(seed_id, doc_id):
        length_norm = 1.2 * (0.25 + 0.75 * bags[doc_id].total() / mean_length)
        return sum(
            idf[w] * bags[doc_id][w] * 2.2 / (bags[doc_id][w] + length_norm)
            for w in bags[seed_id]
        )

    pieces = packing.pack_documents(
        documents(spark, rows).coalesce(1), tokenizer_file, END
    )
    remaining_copies = Counter(doc_id for doc_id, _ in rows)
    for _, (seed, *neighbours) in sorted(
        group_contiguous_pieces(pieces.collect(), "sequence_id", "offset").items()
    ):
        remaining_copies[seed.doc_id] -= seed.start == 0
        ids_in_sequence = {seed.doc_id}
        for piece in neighbours:
            if candidates := set(+remaining_copies) - ids_in_sequence:
                best_score = max(
                    bm25_score(seed.doc_id, doc_id) for doc_id in candidates
                )
                assert bm25_score(seed.doc_id, piece.doc_id) == pytest.approx(
                    best_score
                )
            remaining_copies[piece.doc_id] -= 1
            ids_in_sequence.add(piece.doc_id)


def test_finds_neighbours_across_blocks_and_pages(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "HITS_PER_PASS", 2, raising=False)
    unique_words = "one two three four five six seven eight nine ten red blue".split()
    texts = [
        f"{('cat', 'sea', 'tax')[i % 3]} {word}" for i, word in enumerate(unique_words)
    ]
    pieces = packing.pack_documents(
        documents(spark, texts), tokenizer_file, END, 12, 30
    )
    sequences = group_contiguous_pieces(
        pieces.collect(), "sequence_id", "offset"
    ).values()
    sequence_doc_ids = sorted([piece.doc_id for piece in group] for group in sequences)
    assert sequence_doc_ids == [[0, 3, 6, 9], [1, 4, 7, 10], [2, 5, 8, 11]]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_yields_only_end_tokens(spark, tokenizer_file, texts):
    pieces = packing.pack_documents(
        documents(spark, texts), tokenizer_file, END
    ).collect()
    assert [ids_of(piece) for piece in pieces] == [[END]] * len(texts)


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        packing.pack_documents(
            documents(spark, []), vocabulary_file("byte_bpe_50k.json"), END
        )


def test_search_finds_candidates_across_shards_for_many_seeds(spark):
    words = split_words(
        pa.array([f"topic{row_id % 70} own{row_id}" for row_id in range(210)])
    )
    idf = np.ones(len(words.vocabulary))
    weighted_bags = retrieval.build_weighted_bags(
        words, hash_strings(words.vocabulary), idf, 2
    )
    index = spark.createDataFrame(pa.table({"row_id": np.arange(210), **weighted_bags}))
    pages = retrieval.search(
        index, np.arange(70), np.full(70, -1), np.arange(210) >= 70, 5
    )
    actual = [retrieval.hits_to_row_ids(hits).tolist() for hits in pages]
    assert actual == [[seed + 70, seed + 140] for seed in range(70)]


def test_index_stores_only_terms_shared_by_multiple_documents(spark, tokenizer_file):
    docs_df = documents(
        spark, ["cat sea sea", "cat tax", "red", "blue one", "blue one"]
    )
    index = packing._build_index(docs_df, packing._TermEncoder(tokenizer_file), 10)
    assert [len(row.terms) for row in index.bags.orderBy("row_id").collect()] == [
        1,
        1,
        0,
        2,
        2,
    ]


def test_scoring_long_seeds_uses_bounded_memory():
    terms = [np.arange(row_id % 50, 5000, 50) for row_id in range(2000)]
    weights = [np.full(100, 1 + row_id, np.float32) for row_id in range(2000)]
    bags = pa.record_batch(
        {"row_id": np.arange(2000), "terms": terms, "weights": weights}
    )
    seeds = dictionary_encode_words(
        pa.array(np.tile(np.arange(5000), 64)), 5000 * np.arange(65)
    )
    tracemalloc.start()
    try:
        top_hits = retrieval._best_hits(
            [bags], retrieval._Request(seeds, np.full(64, -1)), 3
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert retrieval.hits_to_row_ids(top_hits).tolist() == [[1999, 1998, 1997]] * 64
    assert peak_bytes < 50 * 2**20


def test_ties_are_broken_by_row_id_regardless_of_shard_order():
    shards = [
        pa.record_batch({"row_id": row_ids, "terms": [[7]] * 3, "weights": [[1.0]] * 3})
        for row_ids in ([6, 7, 8], [0, 1, 2], [3, 4, 5])
    ]
    request = retrieval._Request(
        dictionary_encode_words(pa.array([7]), np.arange(2)), np.array([-1])
    )
    assert retrieval.hits_to_row_ids(
        retrieval._best_hits(shards, request, 2)
    ).tolist() == [[0, 1]]


def test_arrow_batch_limit_bounds_batch_size_for_large_rows(spark):
    df = spark.range(0, 1000, 1, 1).selectExpr("sequence(id, id + 99) AS terms")

    def count_batch_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    with frames.arrow_batch_limit(spark, 8000):
        batch_sizes = [
            row.n for row in df.mapInArrow(count_batch_rows, "n long").collect()
        ]
    assert sum(batch_sizes) == 1000
    assert max(batch_sizes) <= 11
    assert [row.n for row in df.mapInArrow(count_batch_rows, "n long").collect()] == [
        1000
    ]


def test_driver_broadcasts_seeds_in_bounded_batches(spark, tokenizer_file, monkeypatch):
    texts = [
        " ".join(f"{word}{doc_id % 5}" for word in "abcdefgh") for doc_id in range(40)
    ]
    corpus = documents(spark, texts)
    term_counts = []
    broadcast = spark.sparkContext.broadcast

    def record_term_count(value):
        if isinstance(value, retrieval._Request):
            term_counts.append(len(value.queries.codes))
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_term_count)
    monkeypatch.setattr(packing, "OPEN_ONE_IN", 2)
    unbatched = packing.pack_documents(corpus, tokenizer_file, END, 50).collect()
    assert max(term_counts) > 24
    term_counts.clear()
    monkeypatch.setattr(retrieval, "TERMS_PER_SEARCH", 24, raising=False)
    batched = packing.pack_documents(corpus, tokenizer_file, END, 50).collect()
    assert max(term_counts) == 24
    assert sorted(batched) == sorted(unbatched)


def test_search_input_is_filtered_to_candidates(spark):
    bags = spark.range(200).selectExpr(
        "id AS row_id", "array(id) AS terms", "array(1F) AS weights"
    )
    candidate_ids = [0, 31, 32, 63, 64, 127, 199]
    filtered_df = retrieval._wanted(bags, np.isin(np.arange(200), candidate_ids))
    assert sorted(row.row_id for row in filtered_df.collect()) == candidate_ids


def test_search_balances_documents_across_cores(
    spark, tmp_path, configure, monkeypatch
):
    n_files = 2 * spark.sparkContext.defaultParallelism
    terms = "transform(sequence(1, 100), n -> xxhash64(id, n)) AS terms"
    bags = spark.range(0, 100 * n_files, 1, n_files)
    bags = bags.selectExpr("id AS row_id", terms, "array_repeat(1F, 100) AS weights")
    bags.write.parquet(str(tmp_path / "bags"))
    file_bytes = max(file.stat().st_size for file in tmp_path.glob("bags/*.parquet"))
    configure({"spark.sql.files.maxPartitionBytes": str(file_bytes * 2 // 3)})

    def count_documents(batches, request, page_size):
        return np.array([[sum(map(len, batches))]])

    monkeypatch.setattr(retrieval, "_best_hits", count_documents)
    stored_df = spark.read.parquet(str(tmp_path / "bags"))
    is_candidate = np.ones(100 * n_files, bool)
    (docs_per_task,) = retrieval.search(
        stored_df, np.array([0]), np.array([-1]), is_candidate, 1000
    )
    assert docs_per_task.tolist() == [200] * (n_files // 2)


@pytest.mark.parametrize("page", [1, 40, 2000])
def test_pagination_matches_brute_force_with_skewed_terms_and_ties(page):
    rng = np.random.default_rng(0)
    doc_term_mask = rng.random((1500, 900)) < rng.random((1500, 1)) * 80 / np.arange(
        1, 901
    )
    doc_term_mask[::50] = False
    weights = (doc_term_mask * rng.integers(1, 4, doc_term_mask.shape)).astype(
        np.float32
    )
    row_ids = rng.permutation(1500)
    bags = pa.record_batch(
        {
            "row_id": row_ids,
            "terms": [np.flatnonzero(row) for row in doc_term_mask],
            "weights": [row[row > 0] for row in weights],
        }
    )
    query_mask = doc_term_mask[:600] & (np.arange(900) % 7 > 0)
    seeds = dictionary_encode_words(
        pa.array(query_mask.nonzero()[1]), np.append(0, query_mask.sum(axis=1).cumsum())
    )
    batches = [bags[:1], bags[1:1], bags[1:1100], bags[1100:]]

    first_page = retrieval._best_hits(
        batches, retrieval._Request(seeds, np.full(600, -1)), page
    )
    second_page = retrieval._best_hits(
        batches, retrieval._Request(seeds, first_page[:, -1]), page
    )
    for scores, hits in zip(
        query_mask @ weights.T, np.hstack([first_page, second_page])
    ):
        expected = row_ids[np.lexsort((row_ids, -scores))][: np.count_nonzero(scores)]
        actual = retrieval.hits_to_row_ids(hits[hits < retrieval._NO_HIT])
        assert actual.tolist() == expected[: 2 * page].tolist()


def test_scoring_does_not_allocate_per_batch_index():
    terms = [np.arange(500)] * 2000
    weights = [np.ones(500, np.float32)] * 2000
    bags = pa.record_batch(
        {"row_id": np.arange(2000), "terms": terms, "weights": weights}
    )
    seeds = dictionary_encode_words(pa.array(np.arange(500)), np.array([0, 500]))
    tracemalloc.start()
    try:
        top_hits = retrieval._best_hits(
            [bags], retrieval._Request(seeds, np.array([-1])), 2
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert retrieval.hits_to_row_ids(top_hits).tolist() == [[0, 1]]
    assert peak_bytes < bags.nbytes / 2


def test_search_deduplicates_page_requests(spark, monkeypatch):
    bags = spark.range(6).selectExpr(
        "id AS row_id", "array(id % 2) terms", "array(1F) weights"
    )
    seed_counts = []
    broadcast = spark.sparkContext.broadcast

    def record_seed_count(value):
        if isinstance(value, retrieval._Request):
            seed_counts.append(len(value.after))
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_seed_count)
    ((first_hit,),) = retrieval.search(
        bags, np.array([1]), np.array([-1]), np.ones(6, bool), 1
    )
    seeds = np.array([1, 1, 0, 1])
    cursors = np.array([first_hit, -1, -1, -1])
    pages = retrieval.search(bags, seeds, cursors, np.ones(6, bool), 2)
    actual = [retrieval.hits_to_row_ids(hits).tolist() for hits in pages]
    assert actual == [[3, 5], [1, 3], [0, 2], [1, 3]]
    assert seed_counts == [1, 3]


def test_index_stores_large_vocabulary_compactly(spark, tokenizer_file):
    df = spark.range(0, 1000, 1, 1).selectExpr(
        "id AS doc_id",
        "array_join(sequence(id div 5 * 1000, id div 5 * 1000 + 999), ' ') AS text",
    )
    index = packing._build_index(
        df, packing._TermEncoder(tokenizer_file), packing.BLOCK_BYTES
    )
    footers = [pq.read_metadata(file) for file in index.bags.inputFiles()]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    chunks = [
        row_group.column(index.bags.columns.index("terms")) for row_group in row_groups
    ]
    assert sum(chunk.num_values for chunk in chunks) == 1_000_000
    assert sum(chunk.total_uncompressed_size for chunk in chunks) < 4_000_000


def test_batched_search_scans_corpus_once(spark, monkeypatch):
    terms = [[i % 7, 10 + i % 5, 20 + i // 3] if i < 18 else [] for i in range(20)]
    rows = [
        (i, doc_terms, [1.0 + i] * len(doc_terms)) for i, doc_terms in enumerate(terms)
    ]
    bags = spark.createDataFrame(
        rows, "row_id long, terms array<long>, weights array<float>"
    )
    scans, filter_candidates = [], retrieval._wanted

    def record_scan(*args):
        scans.append(filter_candidates(*args))
        return scans[-1]

    monkeypatch.setattr(retrieval, "_wanted", record_scan)
    monkeypatch.setattr(retrieval, "TERMS_PER_SEARCH", 18)
    n_terms = np.array([*map(len, terms)])
    seeds = np.arange(20)[::-1]
    pages = retrieval.search_in_parts(
        bags, n_terms, seeds, np.full(20, -1), np.ones(20, bool), 20
    )
    for seed, hits in zip(seeds, pages, strict=True):
        scores = np.array(
            [len({*terms[seed]} & {*doc_terms}) for doc_terms in terms]
        ) * np.arange(1, 21)
        expected = np.argsort(-scores, kind="stable")[: np.count_nonzero(scores)]
        assert retrieval.hits_to_row_ids(hits).tolist() == expected.tolist()
    assert sum(scan.count() for scan in scans) == 20


def test_broadcast_seeds_are_encoded_compactly(spark, monkeypatch):
    terms = "shuffle(sequence(id % 5, 4999, 5)) AS terms"
    bags = spark.range(200).selectExpr(
        "id AS row_id", terms, "array_repeat(1F, 1000) AS weights"
    )
    payload_sizes = []
    broadcast = spark.sparkContext.broadcast

    def record_payload_size(value):
        if isinstance(value, retrieval._Request):
            payload_sizes.append(len(pickle.dumps(value)))
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_payload_size)
    pages = retrieval.search(
        bags, np.arange(200), np.full(200, -1), np.ones(200, bool), 2
    )
    actual = [retrieval.hits_to_row_ids(hits).tolist() for hits in pages]
    assert actual == [[seed % 5, seed % 5 + 5] for seed in range(200)]
    assert 0 < sum(payload_sizes) < 2 * 200_000


def test_cleanup_deletes_only_search_index(spark, tokenizer_file, monkeypatch):
    corpus = frames.settle(documents(spark, ["cat sea", "cat tax", "sea tax"]))
    index_files, original_plan = [], packing._plan

    def record_index_files(index, window):
        index_files.extend(index.bags.inputFiles())
        return original_plan(index, window)

    monkeypatch.setattr(packing, "_plan", record_index_files)
    pieces = packing.pack_documents(corpus, tokenizer_file, END)
    assert index_files
    assert not any(folders.exists(spark, file) for file in index_files)
    assert pieces.count() == len(pieces.collect()) == corpus.count() == 3


def test_token_ids_are_shuffled_to_blocks_once(spark, tokenizer_file, monkeypatch):
    shuffled_arrays = []
    map_answered = packing.map_answered

    def record_arrays(word_blocks, lookup_dfs, *args, **kwargs):
        shuffled_arrays.extend(
            blocks.expand(array) for df in lookup_dfs for array in df.first().arrays
        )
        return map_answered(word_blocks, lookup_dfs, *args, **kwargs)

    monkeypatch.setattr(packing, "map_answered", record_arrays)
    pieces = packing.pack_documents(
        documents(spark, ["cat sea", "cat tax"]), tokenizer_file, END
    )
    assert [piece.length for piece in pieces.collect()] == [3, 3]
    assert sum(isinstance(array, pa.Array) for array in shuffled_arrays) == 1

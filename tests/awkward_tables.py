"""Small test tables covering edge cases. All texts, errors and corrupt files are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from embedmill.sources import npy
from tests import brute_force

START_TIME = datetime(2025, 3, 9, 23, 58, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "nan",
    "007",
    "\\N",
    "plain words",
    " padded ",
    "a\nb",
    "a b",
    "cr\rlf\r\n",
    'say "hi", twice',
    "back\\",
    "tab\there",
    "e\u0301\u2028😀",
    "Жук ズ",
]
POSITIONS = [*range(0, 57), *range(58, 160), *range(200, 263), 1000]


def write_tables(folder: Path, n_rows: int | None = None) -> str:
    """Write all tables, optionally limited to their first `n_rows`, and return the folder path."""
    builders = [
        source_entities,
        corpus_files,
        corpus_rows,
        corpus_edits,
        shard_files,
        run_reports,
        chunk_outcomes,
        model_calls,
        dataset_rows,
        variant_vectors,
        query_vectors,
        search_hits,
        embeddings,
        bundle_vectors,
        bundle_lists,
    ]
    for build in builders:
        table = build(random.Random(build.__name__))
        pq.write_table(table[:n_rows], folder / f"{build.__name__}.parquet")
    return str(folder)


def source_entities(draw):
    row_numbers = [-(2**62), 2**62, *draw.sample(range(-50, 900), 200)]
    splits = ["corpus"] * 8 + ["queries", "Corpus"]
    rows = [(n, draw.choice(splits), *draw.choices(TEXTS, k=3)) for n in row_numbers]
    rows += [(1000 + n, "corpus", "same", "same", "same") for n in range(110)]
    rows.append((2000, "corpus", "long", "t", "😀" * 8191))
    return _table(rows, row_no=pa.int64(), split_name=pa.string(), **_RECORD_FIELDS)


def corpus_files(_):
    contents = [
        '_id,title,text\na,"b\n""c""",\n',
        "",
        "_id,title,text\r\n,,",
        '_id,title,text\n"a',
    ]
    rows = [(f"{index}.csv", content) for index, content in enumerate(contents)]
    return _table(rows, file_name=pa.string(), content=pa.string())


def corpus_rows(draw):
    text_lengths = {3: 8190, 110: 8191, 111: 8191, 149: 9000, 262: 8191, 1000: 8191}
    rows = [
        (
            pos,
            draw.choice(["hot", "hot", None, "", f"e{pos}", f"e{pos}"]),
            *draw.choices(TEXTS, k=2),
        )
        for pos in POSITIONS
        if pos not in text_lengths and not 150 <= pos < 160
    ]
    rows += [
        (pos, f"long{pos}", "t", "😀" * length) for pos, length in text_lengths.items()
    ]
    rows += [(pos, f"calm{pos}", None, "a\nb") for pos in range(150, 160)]
    return _table(draw.sample(rows, len(rows)), pos=pa.int64(), **_RECORD_FIELDS)


def corpus_edits(draw):
    ids = ["hot"] * 20 + [
        "",
        "HOT",
        "new1",
        "new2",
        "new3",
        *(f"e{n}" for n in range(40, 75)),
    ]
    rows = [
        (
            edit_id,
            draw.choice(ids),
            *draw.choices(TEXTS, k=2),
            draw.random() < 0.3,
            _timestamp_at(draw.randrange(6)),
        )
        for edit_id in draw.sample(range(500), 120)
    ]
    rows += [
        (900, "calm150", "nan", "a b", False, START_TIME),
        (901, "long1000", None, None, True, START_TIME),
    ]
    return _table(
        _with_duplicates(rows, draw),
        edit_id=pa.int64(),
        **_RECORD_FIELDS,
        deleted=pa.bool_(),
        edited_at=_TIMESTAMP_TYPE,
    )


def shard_files(draw):
    def make_shard(dim, start, n_rows, shift=0.0):
        matrix = np.arange(start, start + n_rows)[:, None] + np.arange(dim) / 64
        matrix[n_rows // 2 :] += shift
        return f"embedded_dim_{dim}_{start}_{n_rows}.npy", npy.encode(matrix)

    chunks = [
        (50 * key, len(list(group)))
        for key, group in groupby(POSITIONS, lambda p: p // 50)
    ]
    files = dict(make_shard(dim, *chunk) for dim in (4, 16) for chunk in chunks)
    files.update([make_shard(8, 0, 50), make_shard(8, 90, 25), make_shard(8, 100, 0)])
    files.update(make_shard(32, 95 - n % 3, 4 + n, n % 2) for n in range(14))
    _, valid_content = make_shard(8, 0, 2)
    special_floats = np.array([[NAN, 0.0], [INF, -0.0], [NAN, 0.0]])
    files |= {
        "embedded_dim_2_0_3.npy": npy.encode(special_floats),
        "embedded_dim_2_1_2.npy": npy.encode(special_floats[1:] * [1, -1]) + b"surplus",
        "embedded_dim_16_200_50.npy": files["embedded_dim_16_200_50.npy"][:-1],
        "embedded_dim_8_200_50.npy": b"",
        "embedded_dim_8_300_2.npy": bytes(len(valid_content)),
        "embedded_dim_8_310_2.npy": valid_content[:60],
        "embedded_dim_8_320_3.npy": valid_content,
        "embedded_dim_9_330_3.npy": valid_content,
        "embedded_dim_8_340_2.npy": npy.encode(np.zeros((2, 8), np.float32)),
        "embedded_dim_8_350_2.npy": npy.encode(np.zeros(16)),
        "embedded_dim_8_360_9223372036854775807.npy": valid_content,
    }
    non_shard_names = [
        "embedded_dim_8_150_10.npy.tmp",
        "embedded_dim_8_0_50.npy.tmp",
        "embedded_dim_8_050_2.npy",
        "embedded_dim_8_250_13.npy.tmp.tmp",
        "EMBEDDED_dim_8_0_2.npy",
        "embedded_dim_8_0_2.npy\n",
        "embedded_dim_2147483648_0_2.npy",
        "embedded_dim_8_-50_2.npy",
        "notes.txt",
    ]
    files |= dict.fromkeys(non_shard_names, valid_content)
    rows = [
        (name, _timestamp_at(draw.randrange(3)), content)
        for name, content in files.items()
    ]
    return _table(
        rows, file_name=pa.string(), modified_at=_TIMESTAMP_TYPE, content=pa.binary()
    )


def run_reports(draw):
    def make_report(*failed_starts, timestamp="2025-03-09T23:59:59.000001"):
        successes = [
            {"success": True, "rows": 50, "chunk_start": 0, "filename": "é\n"}
        ] * 2
        failures = [
            {"rows": 0, "chunk_start": start, "error": draw.choice(TEXTS)}
            for start in failed_starts
        ]
        report = {"timestamp": timestamp, "summary": {"failed_chunks": 9}}
        return json.dumps(
            {**report, "successful_chunks": successes, "failed_chunks": failures},
            indent=2,
        )

    bodies = {
        ("a", 8, 1): make_report(250),
        ("a", 8, 2): make_report(
            100, 50, "unknown_3", 50, 7, 0, 200, None, timestamp="2025-03-10T00:00:00"
        ),
        ("a", 16, 3): make_report(150),
        ("a/nested", 8, 1): make_report(1000, 100),
        ("b", 8, 1): make_report(150),
        ("b", 8, 2): make_report(150)[:-2],
        ("c", 8, 1): "",
        ("d", 8, 1): f"[{make_report(150)}]",
        ("e", 8, 1): make_report(150) + " and more",
        ("f", 8, 1): " {}\n",
        ("g", 8, 1): make_report("unknown_0"),
        ("h", 8, 1): make_report(),
        ("i", 8, 1): "null",
        ("j", 8, 1): make_report(150) * 2,
    }
    format_path = "{}/progress_report_dim_{}_20250309_00000{}.json".format
    files = {format_path(*key): text for key, text in bodies.items()}
    files |= {
        format_path("a", 8, 9) + ".bak": make_report(150),
        format_path("a", "08", 9): make_report(150),
    }
    rows = [
        (path, _timestamp_at(draw.randrange(99)), text) for path, text in files.items()
    ]
    return _table(
        rows, file_path=pa.string(), modified_at=_TIMESTAMP_TYPE, body=pa.string()
    )


def chunk_outcomes(draw):
    errors = [
        None,
        "",
        "Error code: 429 - x",
        "Error code: 42",
        "x\nError code: 500",
        "Process error",
    ]
    rows = []
    for outcome_id in range(400):
        success = draw.random() < 0.4
        dim = draw.choice([8, 16])
        start = draw.choice([0, 0, 0, 50, 100, 250, 7, None])
        n_rows = draw.choice([50, 49, 13])
        file_name = draw.choice(
            [f"embedded_dim_{dim}_{start}_{n_rows}.npy", "notes.txt", None]
        )
        finished_at = _timestamp_at(
            30 * draw.randrange(150) + draw.choice([0, 0, 1e-6])
        )
        rows.append(
            (
                outcome_id,
                draw.choice([1, 1, 1, 2, 3, 4, outcome_id]),
                draw.choice(["m1", "m1", "a/b c"]),
                dim,
                start,
                success,
                n_rows * success,
                draw.choice([None, 0, 1, 3]),
                file_name,
                None if success else draw.choice(errors),
                finished_at,
            )
        )
    return _table(
        _with_duplicates(rows, draw),
        outcome_id=pa.int64(),
        run_id=pa.int64(),
        model=pa.string(),
        dim=pa.int32(),
        chunk_start=pa.int64(),
        success=pa.bool_(),
        n_rows=pa.int64(),
        attempts=pa.int32(),
        file_name=pa.string(),
        error=pa.string(),
        finished_at=_TIMESTAMP_TYPE,
    )


def model_calls(draw):
    rows = []
    for call_id in draw.sample(range(900), 300):
        n_inputs = draw.choice([0, 2, 3, 3])
        valid_reply = [
            {"embedding": [call_id, draw.choice([0.5, None, NAN])]}
            for _ in range(n_inputs)
        ]
        invalid_replies = [
            None,
            [],
            valid_reply + valid_reply,
            [None],
            [{"embedding": None}],
            [{"embedding": [1.0]}],
        ]
        sent_at = _timestamp_at(
            draw.randrange(100, 140) + draw.choice([0, 0, 0.0009, 0.5])
        )
        rows.append(
            (
                call_id,
                draw.choice([1, 1, 2]),
                "m1",
                2,
                draw.choice([0, 0, 0, 1, 56, 262]),
                n_inputs,
                draw.choice([1, 1, 2, 2, 3, 4]),
                sent_at,
                draw.choice([None, 0, 0, 500, 1000]),
                draw.choice([None, 7, 100]),
                draw.choice([None] * 6 + ["", "boom"]),
                draw.choice([valid_reply] * 9 + invalid_replies),
            )
        )
    return _table(
        _with_duplicates(rows, draw),
        call_id=pa.int64(),
        run_id=pa.int64(),
        model=pa.string(),
        dim=pa.int32(),
        chunk_start=pa.int64(),
        n_inputs=pa.int32(),
        attempt=pa.int32(),
        sent_at=_TIMESTAMP_TYPE,
        latency_ms=pa.int64(),
        tokens=pa.int64(),
        error=pa.string(),
        reply=pa.list_(pa.struct([("embedding", _VECTOR_TYPE)])),
    )


def dataset_rows(draw):
    rows = [
        (pos, *draw.choices(TEXTS, k=3), *_sample_topic_and_vector(draw, 128))
        for pos in draw.sample(range(-20, 700), 450)
    ]
    return _table(
        rows,
        pos=pa.int64(),
        **_RECORD_FIELDS,
        topic=pa.string(),
        embedding=_VECTOR_TYPE,
    )


def query_vectors(draw):
    rows = [
        (query_id, "text", *_sample_topic_and_vector(draw, 128))
        for query_id in range(20)
    ]
    rows += [
        (20, None, "rare", _make_cluster_center("rare", 128)),
        (21, None, "a", [0.0] * 128),
    ]
    return _table(
        rows,
        query_id=pa.int64(),
        text=pa.string(),
        topic=pa.string(),
        embedding=_VECTOR_TYPE,
    )


def variant_vectors(draw):
    rows = [(0, 7, [1.0] * 7), (1, 9, None), (99, 4096, [1.0] * 4096)]
    for pos in range(40):
        _, full_vector = _sample_topic_and_vector(draw, 3072)
        for dim in draw.sample([512, 1024, 1536, 3072], draw.choice([4, 4, 4, 4, 3])):
            use_prefix = full_vector and draw.random() < 0.9
            rows.append(
                (
                    pos,
                    dim,
                    (
                        full_vector[:dim]
                        if use_prefix
                        else _sample_topic_and_vector(draw, dim)[1]
                    ),
                )
            )
    return _table(rows, pos=pa.int64(), dim=pa.int32(), embedding=_VECTOR_TYPE)


def search_hits(draw):
    rows = []
    for search_id in range(60):
        setup_and_query = draw.choice("ab"), draw.choice(
            [3, draw.randrange(25), draw.randrange(25)]
        )
        for rank in range(
            draw.choice([0, 1]), draw.choice([2, 11, 14]) if search_id else 300
        ):
            pos = draw.choice([None, 5, *draw.choices(range(-20, 60), k=4)])
            rows.append(
                (
                    search_id,
                    *setup_and_query,
                    draw.choice([None, None, float(search_id % 7)]),
                    rank,
                    pos,
                )
            )
    return _table(
        _with_duplicates(rows, draw),
        search_id=pa.int64(),
        setup=pa.string(),
        query_id=pa.int64(),
        latency_ms=pa.float64(),
        hit_rank=pa.int32(),
        pos=pa.int64(),
    )


def embeddings(draw):
    rows = [
        (3 * index, _sample_topic_and_vector(draw, 64)[1], 0) for index in range(40)
    ]
    return _table(
        rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()), label=pa.int32()
    )


def bundle_vectors(draw):
    dataset_vectors = dataset_rows(random.Random("dataset_rows"))[
        "embedding"
    ].to_pylist()
    split_sizes = {1: (150, 60), 2: (7, 9), 3: (0, 2), 4: (3, 0)}
    rows = []
    for bundle_id, counts in split_sizes.items():
        for side, count in zip(("train", "test"), counts):
            for idx in range(count):
                vector = (
                    draw.choice(dataset_vectors)
                    if idx % 9
                    else _sample_topic_and_vector(draw, 128)[1]
                )
                float32_vector = vector and [x and float(np.float32(x)) for x in vector]
                rows.append(
                    (bundle_id, side, idx, float32_vector if bundle_id == 2 else vector)
                )
    return _table(
        rows,
        bundle_id=pa.int64(),
        side=pa.string(),
        idx=pa.int64(),
        embedding=_VECTOR_TYPE,
    )


def bundle_lists(draw):
    vectors_by_split = {}
    for row in bundle_vectors(random.Random("bundle_vectors")).to_pylist():
        vector = np.array(row["embedding"] or [], float)
        if len(vector) == 128 and np.isfinite(vector).all():
            vectors_by_split.setdefault((row["bundle_id"], row["side"]), {})[
                row["idx"]
            ] = vector
    rows = [
        (1, 999, [0], [0.0]),
        (3, 0, [], []),
        (3, 1, [0], [0.0]),
        (5, 0, None, None),
    ]
    for bundle_id in (1, 2):
        indices, train = map(
            np.array, zip(*vectors_by_split[bundle_id, "train"].items())
        )
        for idx, vector in list(vectors_by_split[bundle_id, "test"].items())[1:]:
            exact_distances = brute_force.distances(vector[None], train)[0]
            order = np.lexsort((-indices, exact_distances))
            order = order[-100:] if idx % 7 == 0 else order[:100]
            neighbors, distances = (
                indices[order].tolist(),
                exact_distances[order].round(7).tolist(),
            )
            corrupted = [
                (None, distances),
                (neighbors, None),
                (neighbors[1:], distances),
                (neighbors * 2, distances * 2),
            ]
            corrupted += [
                ([bad_id, *neighbors[1:]], distances)
                for bad_id in (None, -1, 999, neighbors[1])
            ]
            corrupted += [
                (neighbors, [*distances[:-1], bad_value])
                for bad_value in (None, NAN, INF, distances[-1] + 1e-4)
            ]
            both_sort_orders = [
                (neighbors, distances),
                (neighbors[::-1], distances[::-1]),
            ]
            rows.append(
                (bundle_id, idx, *draw.choice(corrupted + both_sort_orders * 7))
            )
    return _table(
        rows,
        bundle_id=pa.int64(),
        test_idx=pa.int64(),
        neighbors=pa.list_(pa.int64()),
        distances=_VECTOR_TYPE,
    )


_RECORD_FIELDS = {"_id": pa.string(), "title": pa.string(), "text": pa.string()}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_VECTOR_TYPE = pa.list_(pa.float64())


def _table(rows, **types):
    return pa.table([list(column) for column in zip(*rows)], pa.schema(types))


def _timestamp_at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def _with_duplicates(rows, draw):
    rows = rows + draw.choices(rows, k=len(rows) // 5)
    return draw.sample(rows, len(rows))


def _make_cluster_center(seed, dim):
    rng = random.Random(seed)
    return [rng.gauss() for _ in range(dim)]


def _sample_topic_and_vector(draw, dim):
    """Sample a topic and a vector near its cluster center.

    About 33% of vectors are replaced by a shared placeholder, and 10% by zero or invalid vectors.
    """
    topic = draw.choice(["a", "a", "a", "b", "c", "A", "", None])
    vector = [x + draw.gauss() for x in _make_cluster_center(str(topic), dim)]
    random_value = draw.random()
    if random_value < 0.33:
        scale = draw.choice([1.0, 1.0, 4.0])
        vector = [scale * x for x in _make_cluster_center("placeholder", dim)]
    elif random_value < 0.43:
        non_finite_vectors = [
            [*vector[1:], bad_value] for bad_value in (None, NAN, INF, -INF)
        ]
        vector = draw.choice(
            [
                None,
                [],
                vector[1:],
                vector * 2,
                [0.0] * dim,
                [-0.0] * dim,
                *non_finite_vectors,
            ]
        )
    return topic, vector

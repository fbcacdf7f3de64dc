"""DuckDB SQL fragments shared by several query definitions."""

MODEL_INPUT = (
    "replace(coalesce(title, 'nan') || ' ' || coalesce(text, 'nan'), chr(10), ' ')"
)

CHUNKED_ROWS = f"""
    SELECT *, 50 * floor(pos / 50)::BIGINT AS chunk_start, {MODEL_INPUT} AS input,
           count(*) OVER chunk AS n_rows, max(length({MODEL_INPUT})) OVER chunk > 8192 AS refused
    FROM corpus_rows WINDOW chunk AS (PARTITION BY floor(pos / 50))
"""

CHUNKS = f"SELECT DISTINCT chunk_start, n_rows FROM ({CHUNKED_ROWS})"

LATEST_EDITS = """
    SELECT * FROM corpus_edits
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY edited_at DESC, edit_id DESC) = 1
"""

OUTCOMES = "SELECT DISTINCT * FROM chunk_outcomes"

CALLS = """
    SELECT DISTINCT ON (call_id) *,
           len([e FOR e IN reply IF len(e.embedding) IS DISTINCT FROM dim])::INT AS bad_vectors,
           coalesce(error IS NULL AND len(reply) = n_inputs AND bad_vectors = 0, false) AS good
    FROM model_calls
"""

FILE_KINDS = r"""
    SELECT file_name, modified_at, content,
           try_cast(name.dim AS INT) AS dim, try_cast(name.start AS BIGINT) AS chunk_start,
           try_cast(name.n AS BIGINT) AS n_rows,
           CASE WHEN dim IS NULL OR chunk_start IS NULL OR n_rows IS NULL THEN 'other'
                WHEN file_name LIKE '%.tmp' THEN 'temporary' ELSE 'shard' END AS kind
    FROM (
        SELECT *, regexp_extract(file_name,
            '^embedded_dim_(0|[1-9]\d*)_(0|[1-9]\d*)_(0|[1-9]\d*)\.npy(?:\.tmp)?$',
            ['dim', 'start', 'n']) AS name
        FROM shard_files)
"""

# Only parses the headers that NumPy writes for row-major, little-endian float64 arrays.
AUDITED_SHARDS = rf"""
    SELECT *, try_cast(shape.n AS BIGINT) AS found_rows, try_cast(shape.d AS BIGINT) AS found_dim,
           CASE WHEN octet_length(content) = 0 THEN 'empty'
                WHEN found_rows IS NULL THEN 'unreadable'
                WHEN octet_length(content) - data_at < 8 * found_rows * found_dim THEN 'truncated'
                WHEN found_dim != dim THEN 'wrong_dimension'
                WHEN found_rows != n_rows THEN 'wrong_count'
                ELSE 'sound' END AS status
    FROM (
        SELECT *, 10 + try_cast('0x' || hex(content[10:10] || content[9:9]) AS INT) AS data_at,
               regexp_extract(content[1:data_at]::VARCHAR,
                   '^.x93NUMPY.*<f8.*False.*\((\d+), (\d+)\), }} *.x0A$', ['n', 'd']) AS shape
        FROM ({FILE_KINDS}) WHERE kind = 'shard')
"""

SHARD_VECTORS = f"""
    SELECT file_name, modified_at, dim, chunk_start + i AS pos, i AS row_no,
           [unhex(array_to_string(list_reverse(regexp_extract_all(word, '..')), ''))::BIT::DOUBLE
            FOR word IN regexp_extract_all(hex(bytes), '.{{16}}')] AS embedding
    FROM (
        SELECT *, content[data_at + 8 * dim * i + 1:data_at + 8 * dim * (i + 1)] AS bytes
        FROM (SELECT *, unnest(range(n_rows)) AS i FROM ({AUDITED_SHARDS}) WHERE status = 'sound'))
"""

NEWEST_VECTORS = f"""
    SELECT * FROM ({SHARD_VECTORS})
    QUALIFY row_number() OVER (PARTITION BY dim, pos ORDER BY modified_at DESC, file_name DESC) = 1
"""

REPORTS = r"""
    SELECT file_path, name.folder AS folder, name.dim::INT AS dim,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS body
    FROM (
        SELECT *, regexp_extract(file_path,
            '^(.+)/progress_report_dim_(0|[1-9]\d*)_\d{8}_\d{6}\.json$', ['folder', 'dim']) AS name
        FROM run_reports)
    WHERE name.dim != ''
"""

NEWEST_REPORTS = f"""
    SELECT *, count(*) OVER (PARTITION BY folder, dim) AS n_reports,
           [try_cast(e ->> 'chunk_start' AS BIGINT)
            FOR e IN json_extract(body, '$.failed_chunks[*]')] AS starts
    FROM ({REPORTS}) QUALIFY file_path = max(file_path) OVER (PARTITION BY folder, dim)
"""


def shard_name(
    dim: int | str, start: str = "chunk_start", n_rows: str = "n_rows"
) -> str:
    """Return a SQL expression for a shard's file name."""
    return f"concat('embedded_dim_', {dim}, '_', {start}, '_', {n_rows}, '.npy')"


def digest_vector(dim: int | str, text: str = "input") -> str:
    """Return a SQL expression that reproduces the `DigestModel` embedding of `text`."""
    hash_expr = "('0x' || md5(seed || ':' || j)[1:4])::INT"
    vector_expr = f"[({hash_expr} - 32767.5) / 32768 FOR j IN range({dim})]"
    return f"[{vector_expr} FOR seed IN [md5('m1:' || {text})]][1]"


def payload_md5(order_by: str) -> str:
    """Return a SQL aggregate for the MD5 of a group's vectors as little-endian float64."""
    element_hex = (
        "array_to_string(list_reverse(regexp_extract_all(hex(x::BIT::BLOB), '..')), '')"
    )
    row_hex = f"array_to_string([{element_hex} FOR x IN embedding], '')"
    return f"md5(unhex(string_agg({row_hex}, '' ORDER BY {order_by})))"


def is_usable(dim: int | str) -> str:
    """Return a SQL predicate that checks `embedding` has `dim` elements, all finite."""
    return f"(len(embedding) = {dim} AND len([x FOR x IN embedding IF isfinite(x)]) = {dim})"


def usable_rows(columns: str, table: str, dim: int | str) -> str:
    """Return a query for `columns` and `embedding`, cast to double, of rows with a valid vector."""
    cast_expr = "[x::DOUBLE FOR x IN embedding]"
    return f"SELECT {columns}, {cast_expr} AS embedding FROM {table} WHERE {is_usable(dim)}"


def cosine_distance(a: str, b: str) -> str:
    """Return a SQL expression for the cosine distance between two lists."""
    similarity = f"coalesce(nullif(list_cosine_similarity({a}, {b}), 'NaN'::DOUBLE), 0)"
    return f"round(least(2, greatest(0, 1 - {similarity})), 9)"


def split(
    source_sql: str,
    by: str = "",
    test_size: str = "least(10000, ceil(n / 10))",
    seed: int = 42,
) -> str:
    """Return a query that splits rows into train and test by `pos` hash, adding `side`, `idx`."""
    partition = f"PARTITION BY {by}" if by else ""
    return f"""
        SELECT * EXCLUDE (place, n), IF(place < {test_size}, 'test', 'train') AS side,
               IF(place < {test_size}, place, place - {test_size})::BIGINT AS idx
        FROM (
            SELECT *, count(*) OVER ({partition}) AS n,
                   row_number() OVER ({partition} ORDER BY md5('{seed}:' || pos), pos) - 1 AS place
            FROM ({source_sql}))
    """


def ranked_pairs(
    queries_sql: str, dataset_sql: str, key: str, on: str = "true", distance: str = ""
) -> str:
    """Return a query that ranks rows `r` by distance to each query `q`, partitioned by `key`."""
    return f"""
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY distance, r.pos)::INT AS rank
        FROM (
            SELECT a.q, b.r, {distance or cosine_distance("a.embedding", "b.embedding")} AS distance
            FROM (SELECT embedding, struct_pack(*COLUMNS(* EXCLUDE embedding)) AS q
                  FROM ({queries_sql})) AS a
            JOIN (SELECT embedding, struct_pack(*COLUMNS(* EXCLUDE embedding)) AS r
                  FROM ({dataset_sql})) AS b ON {on})
    """


def held_out_pairs(split_sql: str, key: str = "q.pos", on: str = "true") -> str:
    """Return a query that ranks a split's train rows by distance to each of its test rows."""
    test, train = (
        f"SELECT * FROM ({split_sql}) WHERE side = '{side}'"
        for side in ("test", "train")
    )
    return ranked_pairs(test, train, key, on)


DATASET = usable_rows("pos, topic", "dataset_rows", 128)
QUERIES = usable_rows("query_id, topic", "query_vectors", 128)
VARIANTS = usable_rows("pos, dim", "variant_vectors", "dim")
QUERY_PAIRS = ranked_pairs(QUERIES, DATASET, "q.query_id")

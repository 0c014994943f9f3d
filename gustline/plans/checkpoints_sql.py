"""DuckDB reference queries for the jobs in ``checkpoints``."""

# Weight matrix shape (rows, columns) per layer. The bias vector has one element per row.
_LAYER_SHAPES = {
    1: ("hidden_dim", "10"),
    2: ("hidden_win", "144"),
    3: ("12", "hidden_win"),
    4: ("1", "hidden_dim"),
}

# Represent every tensor as a matrix, reshaping bias vectors to a single column.
_MATRICES = " UNION ALL ".join(
    f"""SELECT model_id, saved_at, hidden_dim, hidden_win, '{kind[0]}{layer}' AS tensor, {layer} AS layer,
               '{kind}' AS kind, {matrix} AS matrix, {height} AS height, {width} AS width FROM model_checkpoints"""
    for layer, (height, columns) in _LAYER_SHAPES.items()
    for kind, matrix, width in (
        ("weight", f"w{layer}", columns),
        ("bias", f"[[b] FOR b IN b{layer}]", "1"),
    )
)

SHAPE_REPORT = f"""
SELECT model_id, tensor, shape_ok, entries, bad_entries,
       least(hidden_dim, hidden_win) > 0
       AND bool_and(shape_ok AND bad_entries = 0) OVER (PARTITION BY model_id) AS sound
FROM (SELECT *, len([1 FOR line IN matrix IF len(line) = width]) AS full_lines,
             (len(matrix) = height AND full_lines = height) IS TRUE AS shape_ok,
             coalesce(len(flatten(matrix)), 0) AS entries,
             entries - coalesce(len([1 FOR entry IN flatten(matrix) IF isfinite(entry)]), 0) AS bad_entries
      FROM ({_MATRICES}))
"""

VALID_CHECKPOINTS = f"FROM model_checkpoints WHERE model_id IN (SELECT model_id FROM ({SHAPE_REPORT}) WHERE sound)"

PARAMETERS = f"""
SELECT model_id, layer, kind, CAST(i AS INT) AS row_no, CAST(j AS INT) AS col_no, matrix[i + 1][j + 1] AS val, saved_at
FROM (SELECT *, unnest(range(width)) AS j
      FROM (SELECT *, unnest(range(height)) AS i FROM ({_MATRICES}) SEMI JOIN ({VALID_CHECKPOINTS}) USING (model_id)))
"""

ACTIVE_MODELS = f"""
SELECT turb_id, issued_at, logged_rows, model_id, saved_at
FROM (SELECT turb_id, issued_at, count(*) AS logged_rows FROM forecast_log GROUP BY ALL)
LEFT JOIN (SELECT model_id, saved_at FROM ({VALID_CHECKPOINTS})) ON saved_at < issued_at
QUALIFY row_number() OVER (PARTITION BY turb_id, issued_at ORDER BY saved_at DESC, model_id DESC) = 1
"""

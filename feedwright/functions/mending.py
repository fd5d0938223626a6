"""Best-effort recovery of JSON objects from malformed lines, using only built-in Spark functions.

Each line is tokenized, the tokens are normalized to strict JSON, and a single pass finds the boundaries of the
top-level objects. The repaired output must still be validated.
"""

from pyspark.sql import DataFrame

from feedwright.functions.sql import literal

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SINGLE_QUOTED = _STRING.replace('"', "'")
_TOKEN = literal(
    rf"""(?s){_STRING}|{_SINGLE_QUOTED}|["'].*+|[{{}}\[\],:]|[^\s"'{{}}\[\],:]++"""
)
_COMPLETE_VALUE = literal(rf"(?s)\A(?:{_STRING}|true|false|null)\z")
_NONSTANDARD_STRING = literal(r"""\A'|\A"[^\x00-\x1f]*+[\x00-\x1f]""")
_BYTE_ESCAPE = literal(r"(?s)\G((?:[^\\]++|\\[^x])*+\\)x")
_LENIENT_PARSE_ARGS = "'ARRAY<STRING>', map('allowSingleQuotes', 'true', 'allowUnquotedControlChars', 'true')"

_STRICT_TOKEN = f"""CASE
    WHEN token IN ('None', 'NaN', 'nan', 'Infinity', '-Infinity', 'inf', '-inf') THEN 'null'
    WHEN token IN ('True', 'False') THEN lower(token)
    WHEN token RLIKE {_NONSTANDARD_STRING} THEN coalesce(
        btrim(to_json(from_json(concat('[', regexp_replace(token, {_BYTE_ESCAPE}, '$1u00'), ']'), {_LENIENT_PARSE_ARGS})), '[]'),
        token)
    ELSE token END"""

# `first` is the start position of the current object and `whole` is the end of its last complete member. A number
# only counts as complete when followed by a comma, since it may have been truncated.
_OBJECTS = f"""aggregate(
    transform(tokens, (token, place) -> struct(token AS text, place + 1 AS place)),
    struct(0 AS depth, 0 AS first, 0 AS whole,
        CAST(array() AS ARRAY<STRUCT<first: INT, last: INT, cut: BOOLEAN>>) AS found),
    (so_far, token) -> struct(
        CASE WHEN token.text = '{{' OR token.text = '[' AND so_far.depth > 0 THEN so_far.depth + 1
            WHEN token.text IN ('}}', ']') THEN greatest(so_far.depth - 1, 0)
            ELSE so_far.depth END AS depth,
        if(so_far.depth = 0, token.place, so_far.first) AS first,
        CASE WHEN so_far.depth = 0 OR so_far.depth = 2 AND token.text IN ('}}', ']') THEN token.place
            WHEN so_far.depth > 1 THEN so_far.whole
            WHEN token.text = ',' THEN token.place - 1
            WHEN get(tokens, token.place - 2) = ':' AND token.text RLIKE {_COMPLETE_VALUE} THEN token.place
            ELSE so_far.whole END AS whole,
        if(so_far.depth = 1 AND token.text IN ('}}', ']'),
            concat(so_far.found, array(struct(so_far.first AS first, token.place AS last, false AS cut))),
            so_far.found) AS found),
    at_end -> if(at_end.depth = 0, at_end.found,
        concat(at_end.found, array(struct(at_end.first AS first, at_end.whole AS last, true AS cut)))))"""

_REPAIR = f"""CASE
    WHEN decoded != trimmed THEN 'encoded_twice'
    WHEN decoded RLIKE {literal(r"\A\[?\s*\{\s*'")} THEN 'single_quoted'
    WHEN get(tokens, 0) = '[' THEN 'wrapped'
    WHEN size(objects) > 1 THEN 'glued'
    WHEN get(objects, 0).last - get(objects, 0).first + 1 < size(tokens) THEN 'trailing_text'
    ELSE 'loose_syntax' END"""


def repair_json_objects(df: DataFrame, expected_keys: list[str]) -> DataFrame:
    """Return one row per JSON object in `line`, or a single row if there is none. Other columns pass through.

    `piece` is the object's 1-based position in its line, `repair` is the repair type, and `line` is replaced by strict
    JSON. The last two are null if nothing could be parsed. Truncated objects get nulls for missing `expected_keys`.
    """
    passthrough_cols = [column for column in df.columns if column != "line"]
    unquoted = f"""coalesce(
        get(from_json(concat('[', text, ']'), {_LENIENT_PARSE_ARGS}), 0),
        get(from_json(concat('[', text, '"]'), {_LENIENT_PARSE_ARGS}), 0))"""
    steps = {
        "trimmed": f"btrim(make_valid_utf8(line), {literal('\ufeff \t\r')})",
        # Each round of encoding doubles the escapes, so a string cannot have more than 32 layers.
        "decoded": f"""aggregate(sequence(1, 32), trimmed,
            (text, layer) -> if(startswith(text, '"'), coalesce(trim({unquoted}), ''), text))""",
        "loose": f"regexp_extract_all(decoded, {_TOKEN}, 0)",
        "tokens": f"""transform(
            filter(loose, (token, place) -> token != ',' OR coalesce(get(loose, place + 1), '') NOT IN ('}}', ']')),
            token -> {_STRICT_TOKEN})""",
        "objects": _OBJECTS,
    }
    for name, expr in steps.items():
        # Use a generator, because Spark would inline a projection into the higher-order functions of later steps.
        df = df.selectExpr("*", f"explode_outer(array({expr})) AS {name}")

    serialized = """transform(objects, object -> struct(
        array_join(slice(tokens, object.first, object.last - object.first + 1), '') AS text, object.cut AS cut))"""
    objects_df = df.selectExpr(
        *passthrough_cols, f"{_REPAIR} AS repair", f"{serialized} AS found"
    ).selectExpr(
        *passthrough_cols, "repair", "posexplode_outer(found) AS (index, object)"
    )
    missing_keys = (
        f"array_except(array({', '.join(map(literal, expected_keys))}), own_keys)"
    )
    nulls = f"array_join(transform({missing_keys}, key -> concat(',', btrim(to_json(array(key)), '[]'), ':null')), '')"
    is_parsable = "size(own_keys) >= int(object.cut)"
    object_keys = (
        "json_object_keys(concat(object.text, if(object.cut, '}', ''))) AS own_keys"
    )
    return objects_df.selectExpr("*", object_keys).selectExpr(
        *passthrough_cols,
        "coalesce(index, 0) + 1 AS piece",
        f"CASE WHEN {is_parsable} THEN if(object.cut, 'cut_short', repair) END AS repair",
        f"CASE WHEN {is_parsable} THEN if(object.cut, concat(object.text, {nulls}, '}}'), object.text) END AS line",
    )

"""Strict JSON parsing on top of `from_json`. The functions take and return SQL expression strings.

By itself, `from_json` ignores trailing content after the first value and cannot distinguish a missing key from a null.
The input is therefore wrapped in an envelope, `{"<boundary>":[<text>,{"<boundary>":0}]}`, and its object is parsed as
a map. The envelope parses with the sentinel as its second element only if the input is exactly one JSON value. As in
a multipart message, the boundary is random, so no record can spoof the envelope. Non-object input is first wrapped in
a single-member object, so the same parse distinguishes other valid JSON types from malformed JSON.
"""

import secrets

from feedwright.functions.sql import identifier, literal

_BOUNDARY = "b" + secrets.token_hex(6)
_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '2147483647', 'maxNumLen', '2147483647', 'maxNestingDepth', '2147483647',
    'columnNameOfCorruptRecord', 'broken')"""
_MEMBERS = "MAP<STRING, STRING>"

_STRING_TOKEN = literal(r'"((?:[^"\\]++|\\.)*+")')
_STRING_TAG = "s"
_NEXT_NUMBER = literal(r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-\d][-+.\deE]*+)')
_ESCAPE_OR_LITERAL_RUN = literal(r"\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]++")
_OVERFLOW_VALUES = """('"Infinity"', '"-Infinity"')"""
_SHORT_ESCAPE_CHARS = frozenset('"\\/\b\f\n\r\t')


def _tag_strings(text: str) -> str:
    """Prefix every JSON string in `text` with a tag, so strings can still be identified after unquoting."""
    return f"""regexp_replace({text}, {_STRING_TOKEN}, '"{_STRING_TAG}$1')"""


def _string_flags(text: str) -> str:
    """Return whether each value of the JSON object `text` is a string, in reverse member order."""
    tagged_values = f"reverse(map_values(from_json({_tag_strings(text)}, '{_MEMBERS}', {_OPTIONS})))"
    return f"transform({tagged_values}, tagged -> startswith(tagged, '{_STRING_TAG}'))"


def _normalize_json_values(values: str, text: str) -> str:
    """Undo two changes that Spark's JSON writer makes to non-string values.

    It escapes characters outside the Basic Multilingual Plane, such as emoji, and writes numbers that overflow a
    double as quoted strings. Both cases are rare, and only the affected objects are parsed a second time.
    """
    escape = literal("\\u")
    decoded_char = f"decode(unhex(replace(piece, {escape}, '')), 'UTF-16BE')"
    normalized = f"""CASE
        WHEN is_string THEN member
        WHEN member IN {_OVERFLOW_VALUES} THEN replace(btrim(member, '"'), 'Infinity', '1e999')
        ELSE array_join(transform(regexp_extract_all(member, {_ESCAPE_OR_LITERAL_RUN}, 0),
            piece -> if(length(piece) = 12 AND startswith(piece, {escape}), {decoded_char}, piece)), '')
        END"""
    is_nested = "(startswith(member, '{') OR startswith(member, '['))"
    needs_normalization = (
        f"member IN {_OVERFLOW_VALUES} OR {is_nested} AND contains(member, {escape})"
    )
    return f"""if(exists({values}, member -> {needs_normalization}),
        zip_with({values}, {_string_flags(text)}, (member, is_string) -> {normalized}), {values})"""


def parse_document(text: str) -> str:
    """Parse `text` once into a struct of `is_json`, `json_keys` and `json_values`.

    The arrays are null unless the input is an object. Members are in reverse order, so looking up a duplicate key
    finds its last occurrence. Strings are unescaped; all other values are compact JSON text.
    """
    starts_with_brace = f"""({text} LIKE '{{%' OR {text} RLIKE {literal(r"\A\s*\{")})"""
    as_object = f"""if({starts_with_brace}, {text}, concat('{{"":', {text}, '}}'))"""
    envelope = (
        f"""concat('{{"{_BOUNDARY}":[', {as_object}, ',{{"{_BOUNDARY}":0}}]}}')"""
    )
    parsed_envelope = f"from_json({envelope}, '{_BOUNDARY} ARRAY<{_MEMBERS}>, broken STRING', {_OPTIONS})"

    payload, sentinel = (f"get(frame.{_BOUNDARY}, {index})" for index in (0, 1))
    is_valid = f"frame.broken IS NULL AND {sentinel}['{_BOUNDARY}'] IS NOT NULL"
    values = _normalize_json_values(f"reverse(map_values({payload}))", text)
    result = f"""if({is_valid} AND {starts_with_brace},
        struct(true AS is_json, reverse(map_keys({payload})) AS json_keys, {values} AS json_values),
        struct({is_valid} AND size({payload}) = 1 AS is_json, NULL AS json_keys, NULL AS json_values))"""
    # A lambda is the only way to bind a value within a single expression so that it is evaluated once.
    return f"transform(array({parsed_envelope}), frame -> {result})[0]"


def may_have_key(text: str, keys: list[str]) -> str:
    """Check, without parsing, if `text` contains one of `keys` (plain strings) or an escape that could encode one."""
    escape = "\\u" if _SHORT_ESCAPE_CHARS.isdisjoint("".join(keys)) else "\\"
    substrings = [*(f'"{key}"' for key in keys), escape]
    return f"({' OR '.join(f'contains({text}, {literal(substring)})' for substring in substrings)})"


def member(key: str) -> str:
    """Look up `key` in the columns produced by `parse_document`; null if the key is missing."""
    return f"get(json_values, CAST(array_position(json_keys, {key}) AS INT) - 1)"


def raw_member(text: str, key: str) -> str:
    """Like `member`, but preserve numbers exactly as written in `text`. Spark parses fractional numbers as doubles.

    Only values that may contain such a number are reparsed, with their numbers temporarily quoted as tagged strings.
    """
    quoted = f"""regexp_replace({text}, {_NEXT_NUMBER}, '$1"{_BOUNDARY}$2"')"""
    value = f"get({parse_document('quoted')}.json_values, CAST(array_position(json_keys, {key}) AS INT) - 1)"
    unquoted = f"""regexp_replace({value}, '^{_BOUNDARY}|"{_BOUNDARY}([^"]*)"', '$1')"""
    may_be_rounded = f"""{member(key)} RLIKE {literal(r"\d\.\d|Infinity")}"""
    return f"if({may_be_rounded}, transform(array({quoted}), quoted -> {unquoted})[0], {member(key)})"


def typed_paths(text: str) -> str:
    """Return an array of (`json_path`, `json_type`) for all values in `text`; null unless it is one valid JSON object.

    The traversal is breadth-first, one nesting level per step. The number of opening brackets bounds the depth.
    """

    def build_entries(path: str, keys: str, values: str) -> str:
        """Build (path, value) entries from an object's reversed members, keeping the first entry for each key."""
        entries = f"""zip_with({keys}, {values},
            (key, value) -> struct(concat({path}, '.', substr(key, 2)) AS path, value AS value))"""
        return f"""if(size(array_distinct({keys})) = size({keys}), {entries}, transform(array({keys}),
            names -> filter({entries}, (entry, place) -> array_position(names, names[place]) = place + 1))[0])"""

    child_entries = build_entries(
        "parent.path", "reverse(map_keys(object))", "reverse(map_values(object))"
    )
    children = f"""CASE left(parent.value, 1)
        WHEN '{{' THEN transform(array(from_json(parent.value, '{_MEMBERS}', {_OPTIONS})), object -> {child_entries})[0]
        WHEN '[' THEN transform(from_json(parent.value, 'ARRAY<STRING>', {_OPTIONS}),
            value -> struct(concat(parent.path, '[]') AS path, value AS value))
        ELSE array() END"""
    root_entries = build_entries(literal("$"), "top.json_keys", "top.json_values")
    all_entries = f"""aggregate(
        sequence(1, regexp_count({text}, {literal(r"[{\[]")})),
        transform(array({root_entries}), level -> struct(slice(level, 1, 0) AS seen, level AS level))[0],
        (walk, depth) -> if(size(walk.level) = 0, walk, struct(
            concat(walk.seen, walk.level) AS seen, flatten(transform(walk.level, parent -> {children})) AS level)),
        walk -> walk.seen)"""
    json_type = f"""CASE
        WHEN found.value IS NULL THEN 'null'
        WHEN startswith(found.value, '{_STRING_TAG}') THEN 'string'
        WHEN startswith(found.value, '{{') THEN 'object'
        WHEN startswith(found.value, '[') THEN 'array'
        WHEN found.value IN ('true', 'false') THEN 'boolean'
        ELSE if(found.value RLIKE '^-?[0-9]+$', 'integer', 'float') END"""
    path_types = f"transform({all_entries}, found -> struct(found.path AS json_path, {json_type} AS json_type))"
    parsed = (
        f"transform(array({_tag_strings(text)}), marked -> {parse_document('marked')})"
    )
    return f"transform({parsed}, top -> CASE WHEN top.json_keys IS NOT NULL THEN {path_types} END)[0]"


def members(keys: list[str]) -> str:
    """Return an array of the values for `keys`, which are plain strings.

    Most producers write these keys first, in this order and without duplicates. Such objects skip the per-key lookup.
    """
    expected = f"array({', '.join(map(literal, keys))})"
    count = len(keys)
    tail_keys = f"slice(json_keys, 1, greatest(size(json_keys) - {count}, 0))"
    in_order = f"slice(json_keys, -{count}, {count}) = reverse({expected}) AND NOT arrays_overlap({tail_keys}, {expected})"
    per_key_lookup = f"transform({expected}, wanted_key -> {member('wanted_key')})"
    return f"if({in_order}, reverse(slice(json_values, -{count}, {count})), {per_key_lookup})"


def is_object(value: str, text: str, key: str) -> str:
    """Check whether `value`, the value of `key` in `text`, is a JSON object rather than a string containing one."""
    # A string can only contain a quote through an escape, so most lines do not need a second parse.
    may_be_quoted = (
        f"""NOT startswith({value}, '{{"') OR contains({text}, {literal("\\")})"""
    )
    is_string = (
        f"get({_string_flags(text)}, CAST(array_position(json_keys, {key}) AS INT) - 1)"
    )
    return (
        f"(startswith({value}, '{{') AND NOT if({may_be_quoted}, {is_string}, false))"
    )


def extract_strings(text: str, key: str) -> str:
    """Extract the string values of `key` from the objects in `text`; null unless it is exactly one valid JSON array."""
    field = identifier(_STRING_TAG + key)
    elements = f"from_json({_tag_strings(text)}, 'ARRAY<STRING>', {_OPTIONS})"
    objects = f"filter({elements}, element -> startswith(element, '{{'))"
    values = f"transform({objects}, element -> from_json(element, {literal(field + ' STRING')}, {_OPTIONS}).{field})"
    strings = f"transform(filter({values}, tagged -> startswith(tagged, '{_STRING_TAG}')), tagged -> substr(tagged, 2))"
    array_start_pattern = literal(r"\A\s*\[")
    return f"CASE WHEN {text} RLIKE {array_start_pattern} AND {parse_document(text)}.is_json THEN {strings} END"

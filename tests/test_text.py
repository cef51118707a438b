import ast
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from piste import schemas
from piste.functions.text import with_json_text, with_parsed_events
from piste.sources.tables import comp_docs
from tests.brute import parse_events

# Made-up event texts in the shapes older loads stored.
CASES = [
    "{'1': {'detailedResults': True, 'drawTournResults': [{'place': '1', 'name': \"B O'Neil\", 'club': 'None Such'}]}}",
    "{'1': {'detailedResults': False, 'drawTournResults': None}}",
    "{'2': {'drawTournResults': [{'name': 'A\\xa0Reid', 'club': 'True Blue'}]}}",
    "{'3': {'drawTournResults': [{'name': 'Say \"hi\" and \\'bye\\'', 'region': 'Tāmaki'}]}}",
    "{'4': {'drawTournResults': [{'name': 'back\\\\slash', 'uid': None}]}}",
    '{"5": {"detailedResults": true, "drawTournResults": []}}',
    "{'1': {'detailedResults': True, 'drawTou",
    "[]",
    "{'1': true}",
    '{"6": {"detailedResults": true, "drawTournResults": [{"name": "A", "club": "None Such"}]}}',
    "{'7': {'detailedResults': True, 'drawTournResults': [{'name': 'x', 'uid': null}]}}",
    "{'8': {'drawTournResults': [{'name': 'x'}]}}'",
    "{'9': {'detailedResults': NaN}}",
]


def test_strict_rewrite_matches_python(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "events string")
    got = {r["events"]: r["j"] for r in with_json_text(df, "events", "j").collect()}
    for text in CASES:
        expected = parse_events(text)
        if expected is None:
            assert got[text] is None, text
        else:
            assert json.loads(got[text]) == expected, text


def test_rewrite_agrees_with_python_on_landed_documents(spark, odd_dir):
    texts = comp_docs(spark, odd_dir).select("events").where("events IS NOT NULL").distinct()
    for r in with_json_text(texts, "events", "j").collect():
        expected = parse_events(r["events"])
        got = json.loads(r["j"]) if r["j"] is not None else None
        assert got == expected


def test_relaxed_parse_keeps_quoted_words(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "events string")
    schema = schemas.events_map(("detailedResults", "drawTournResults"))
    rows = {r["events"]: r["m"] for r in with_parsed_events(df, "events", "m", schema).collect()}
    first = rows[CASES[0]]["1"]
    assert first["detailedResults"] is True
    assert first["drawTournResults"][0]["name"] == "B O'Neil"
    assert first["drawTournResults"][0]["club"] == "None Such"
    assert rows[CASES[2]]["2"]["drawTournResults"][0]["name"] == "A Reid"
    assert rows[CASES[3]]["3"]["drawTournResults"][0]["name"] == "Say \"hi\" and 'bye'"
    assert rows[CASES[4]]["4"]["drawTournResults"][0]["name"] == "back\\slash"
    assert rows[CASES[6]] is None
    assert rows[CASES[7]] is None
    assert rows[CASES[9]]["6"]["drawTournResults"][0]["club"] == "None Such"
    for mixed_or_broken in CASES[10:]:
        assert rows[mixed_or_broken] is None, mixed_or_broken


names = st.text(alphabet=st.sampled_from(list("abc '\"\\ āTrueNo")), max_size=12)
values = st.recursive(
    st.none() | st.booleans() | st.integers(-50, 50) | names,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(names, inner, max_size=3),
    max_leaves=10,
)


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(names, values, max_size=4))
def test_python_repr_round_trips(spark, value):
    df = spark.createDataFrame([(repr(value),)], "events string")
    out = with_json_text(df, "events", "j").first()["j"]
    assert out is not None
    assert json.loads(out) == ast.literal_eval(repr(value))


def test_text_after_a_value_repeated_keys_and_long_escapes(spark):
    from piste.functions.text import is_json
    bodies = {'{"a": 1} xyz': False, '{"a": 1, "a": 2}': True, '{"a": 1': False, "[1, 2] ": True, "{'a': 1}": False, "7": True,
              "{} {}": False, "": False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r["body"]: r["ok"] for r in df.select("body", is_json(F.col("body")).alias("ok")).collect()} == bodies
    texts = ["{'1': {'name': 'a\\U000e0001b'}}", '{"1": {}} oops}']
    df = spark.createDataFrame([(t,) for t in texts], "events string")
    got = {r["events"]: r["j"] for r in with_json_text(df, "events", "j").collect()}
    assert json.loads(got[texts[0]]) == {"1": {"name": "a\U000e0001b"}} and got[texts[1]] is None


# Texts made up so that a value ends early, goes on or is followed by another one.
BROKEN = ['{"a": {}},"x":2', '{"a": {}},"end":7} junk', '{"a": {}}] junk', '{"a": {}},{"b": {}}', '{"a": {}}]', '{"a": {}', "{'1': {}}, '2': {}",
          '{"a": {}},"mark"', "1,2", "", "  ", '{"a": {}}//']


def test_a_value_must_be_the_whole_text(spark):
    from piste.functions.text import is_json, is_json_object
    df = spark.createDataFrame([(b,) for b in BROKEN], "events string")
    kinds = schemas.events_map(("detailedResults",))
    for r in with_parsed_events(with_json_text(df, "events", "j"), "events", "m", kinds).select(
            "*", is_json(F.col("events")).alias("any"), is_json_object(F.col("events")).alias("object")).collect():
        assert (r.j, r.m, r["any"], r.object) == (None, None, False, False), r.events
    whole = spark.createDataFrame([(b,) for b in ('{"a": 1, "mark": 2}', "[1]", "null", '"{}"')], "body string")
    assert [tuple(r) for r in whole.select(is_json(F.col("body")), is_json_object(F.col("body"))).collect()] == [
        (True, True), (True, False), (True, False), (True, False)]


def test_a_field_of_the_wrong_type_leaves_its_siblings(spark):
    text = '{"1": {"detailedResults": 5, "drawTournResults": [{"name": "A"}]}, "2": {"drawTournResults": 7, "detailedResults": true}}'
    read = with_parsed_events(spark.createDataFrame([(text,)], "events string"), "events", "m",
                              schemas.events_map(("detailedResults", "drawTournResults"))).first().m
    assert (read["1"].detailedResults, read["1"].drawTournResults[0].name) == (None, "A")
    assert (read["2"].detailedResults, read["2"].drawTournResults) == (True, None)

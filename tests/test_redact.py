"""Redaction of made-up bodies against a plain parser that works on the text."""

import json
import re

import pytest

from queueframe.functions.redact import redacted

TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\]:,]|[ \t\n\r]+|[^ \t\n\r{}\[\]:,"]+')


def by_hand(body):
    try:
        if not isinstance(json.loads(body), dict):
            return None
    except (ValueError, TypeError):
        return None
    tokens, out, i = TOKEN.findall(body), [], 0
    while i < len(tokens):
        out.append(tokens[i])
        j = i + 1
        while j < len(tokens) and tokens[j].isspace():
            j += 1
        if tokens[i][0] == '"' and j < len(tokens) and tokens[j] == ":" and json.loads(tokens[i]) in ("email", "displayName"):
            j += 1
            while tokens[j].isspace():
                j += 1
            end, depth = j, 0
            while True:
                depth += (tokens[end] in ("{", "[")) - (tokens[end] in ("}", "]"))
                end += 1
                if depth == 0:
                    break
            out += [*tokens[i + 1:j], "null"]
            i = end
        else:
            i += 1
    return "".join(out)


BODIES = [
    '{"email": "a@b.c", "x": 1.50}', ' {"a":{"displayName" :\n "Zo\\u00eb"}, "email":null }\n', '{"note":"his \\"email\\": \\"x\\", said","Email":"kept"}',
    '{"\\u0065mail":"x","e\\u006Dail" : 12 ,"email":true}', '{"email":{"a":[1,{"email":"x"}],"b":"}"},"c":[{"email":[]}, {"email": [ 1 , 2 ] }]}',
    '{"email":"x","email":"y"}', '{"email":"x"', "[1,2]", "", "   ", None, '{"email":"x"} y', '{"email":"x"}] y', '{"email":"x"}} y', '{"email":"x"},{"a":1}',
    "{'email':'x'}", '{email:"x"}', '{1:2}', '{"email":"a\nb"}', '{"v":"email","w":["email","displayName"]}', '{"email":-1.5e3,"displayName":{}}', "{}",
    '{"a":[{"email":1},{"email":2 }],"email": {"deep":{}} , "z":1}', '{"displayName":"' + "x\\n" * 200_000 + '","note":"' + "\\\"é" * 200_000 + '"}',
    '{"email":[],"l":[' + ",".join(['{"email":"x","n":[1,2]}'] * 3_000) + "]}",
]


def test_only_personal_values_change(spark):
    rows = spark.createDataFrame(list(enumerate(BODIES)), "i int, content string")
    once = rows.select("i", redacted(rows.content).alias("content"))
    for i, content, again in once.select("i", "content", redacted(once.content)).collect():
        assert content == by_hand(BODIES[i]), BODIES[i][:80]
        assert again == content


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_redacted_queues(spark, folder):
    import os

    from queueframe.plans.queues import redact_messages

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    source = spark.read.parquet(f"{folder}/queue_messages.parquet")
    def key(row):
        return tuple(x or "" for x in row)

    expected = sorted(((by_hand(r.content), *r[1:]) for r in source.select("content", "correlationId", "jmsType", "messageId", "queue").collect()), key=key)
    assert sorted((tuple(r) for r in redact_messages(spark, folder).collect()), key=key) == expected

"""Generated messages decode exactly as the plain-Python rules say."""

import json
import random

from tallyflow.functions.decode import decode

from .test_decode import brute_force


def _number(rnd):
    return rnd.choice([
        str(rnd.randint(-10**6, 10**6)), str(rnd.randint(-2**31, 2**31 - 1)),
        str(rnd.choice([2**31, -2**31 - 1, 2**40, 10**25])),
        f"{rnd.uniform(-1e6, 1e6):.3f}", f"{rnd.randint(1, 9)}e{rnd.randint(0, 12)}",
        f"-{rnd.randint(1, 9)}.{rnd.randint(0, 99)}E-{rnd.randint(0, 3)}", "0", "-0", "0.0",
    ])


def _scalar(rnd):
    kind = rnd.randrange(9)
    if kind == 0:
        return _number(rnd)
    if kind == 1:
        return json.dumps(rnd.choice(["", " ", "null", "NULL", " 12 ", "+7", "-3", "1.5", "abc",
                                      "\t42\n", "0x10", "١٢", "99999999999999999999"]))
    if kind == 2:
        return rnd.choice(["true", "false", "null"])
    if kind == 3:
        return json.dumps(rnd.choice(["Anna", "anna ", "Zoë", "İx", "名前", "😀", "a\"b", "a\\b",
                                      "tab\there", "", "null"]), ensure_ascii=rnd.random() < 0.5)
    if kind == 4:
        return rnd.choice(["[]", "[1]", '["a"]', "{}", '{"n":1}', '{"n":{"m":[1,2]}}'])
    if kind == 5:
        return json.dumps(str(rnd.randint(-2**33, 2**33)))
    return _number(rnd) if kind < 7 else json.dumps(rnd.choice(["u1", "u2", "svc"]))


def _message(rnd):
    names = ["user", "counter"]
    fields = []
    for name in names:
        if rnd.random() < 0.85:
            fields.append((name, _scalar(rnd)))
    if rnd.random() < 0.1:
        fields.append((rnd.choice(["User", "x", "COUNTER", "user ", ""]), _scalar(rnd)))
    if rnd.random() < 0.15 and fields:
        fields.append((rnd.choice(names), _scalar(rnd)))
    rnd.shuffle(fields)
    sep = rnd.choice([",", ", ", ",\n  "])
    body = "{" + sep.join(f'"{k}"{rnd.choice([":", " : "])}{v}' for k, v in fields) + "}"
    roll = rnd.random()
    if roll < 0.05:
        body = body + rnd.choice([" x", "}", "{}", "\n", "  "])
    elif roll < 0.08:
        body = body[:rnd.randrange(len(body))]
    elif roll < 0.10:
        body = body.replace('"', "'")
    elif roll < 0.12:
        body = "[" + body + "]"
    return rnd.choice(["", " ", "\n"]) + body


def test_generated_messages_match_brute_force(spark):
    rnd = random.Random(20240304)
    raws = [_message(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "i int, raw string")
    got = {r.i: (r.user, r.counter, r.reject_reason) for r in decode(df, "raw").collect()}
    bad = [(raws[i], got[i], brute_force(raws[i])) for i in range(len(raws))
           if got[i] != brute_force(raws[i])]
    assert not bad, bad[:5]


def test_number_text_after_nested_values(spark):
    deep = '{"user":' * 9 + "1" + "}" * 9
    raws = ['{"user":{"a":1},"user":2.50,"counter":1}', '{"user":1e2,"counter":{"user":7.0},"counter":1} x',
            '{"user":5.0,"counter":[{"user":7},{"b":"}"}],"counter":1}}', '{"\\u0075ser":-0,"counter":"\\"}"}',
            f'{{"user":{deep},"counter":[{deep},"]",{deep}],"user":3.10,"counter":2}}, {{"user":4}}',
            '{"user":9.0,"user":{"user":1.0},"user":8.00,"counter":"4"}']
    got = decode(spark.createDataFrame([(r,) for r in raws], "raw string"), "raw").collect()
    assert [r.user for r in got if r.reject_reason is None] == ["2.50", "1e2", "5.0", "3.10", "8.00"]

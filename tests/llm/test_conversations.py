"""Chat formatting and repair of conversations.  All turns are made up."""

import hashlib
import random
from itertools import product

import pytest

from concord.llm import turns
from concord.llm.chat import ChatTemplate, NotFormatted, digest_conversations, format_conversations

SCHEMA = "conv_id long, turn int, role string, text string, part string"
PIECES = ["</s>", "[INST]", "[/INST]", "<s>", "<<SYS>>", "<</SYS>>", "[ROLE]", "[/TURN]", "\\", "<", "[", "\\/INST]", "[\\", "ok", " ", "\n"]


def texts(count, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 8))) for _ in range(count)]


def test_any_text_is_read_back():
    template = ChatTemplate()
    for role in ["user", "assistant", "system", "tool", "", "[/ROLE]", "a\\[ROLE]b"]:
        for text in texts(400, len(role)):
            parts = template.write(role, text)
            assert [turn[:2] for turn in template.parse("".join(parts))] == [(role, text)]
            assert template.unescape(parts[1]) == text
            assert template.marker.search(parts[1]) is None


def test_plain_text_stays_as_it_is():
    assert ChatTemplate().write("user", "a [b] <c> \\ d") == ("[INST]", "a [b] <c> \\ d", "[/INST]")


@pytest.mark.parametrize("text", ["hello", "[INST]hello", "[INST]a</s>", "[/INST]", "[ROLE]x", "[ROLE]x[/ROLE]y</s>"])
def test_parser_refuses_other_text(text):
    with pytest.raises(NotFormatted):
        list(ChatTemplate().parse(text))


def test_overlapping_markers_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(marks={"user": ("<a>", "\nend\n")})
    with pytest.raises(ValueError):
        ChatTemplate(marks={"user": ("<a>", "x<a>")})


def test_conversations_are_read_back_in_parts(spark):
    said = texts(60, 5)
    rows = [(i % 4, i, ["user", "assistant", "tool"][i % 3], text, "old") for i, text in enumerate(said)]
    rows += [(4, 0, None, None, None), (4, None, "assistant", "first", None), (None, 1, "user", "x" * 50_000, None),
             (5, 0, "assistant", "", None), (5, 0, "assistant", "", None)]
    table = spark.createDataFrame(rows, SCHEMA)
    for size in (1, 100, 1 << 22):
        formatted = format_conversations(table, part_chars=size)
        found = {r.conv_id: r for r in digest_conversations(formatted).collect()}
        assert {r.conv_id: r for r in digest_conversations(formatted, arranged=True).collect()} == found
        assert len(found) == 7
        for key, row in found.items():
            own = sorted(((r[1] is not None, r[1], r[2] or "", r[3] or "") for r in rows if r[0] == key), key=lambda r: r[:2])
            learned = "".join(r[3] for r in own if r[2] == "assistant")
            whole = "".join(f"{r[2]}\n{r[3]}\n" for r in own)
            assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
            assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
            assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert size > 1 or formatted.count() == len(rows)


def every_repair(conversation):
    """Cost and letters of every repair with at most two insertions in a row."""
    options = []
    for initial, fault in conversation:
        cost = 3 if fault == "truncated" else 0
        options.append([("D", 4, "")] + ([] if fault in ("blank", "duplicate") else
                                        [("K", cost, initial), ("R", cost + 3, "u"), ("R", cost + 3, "a")]))
    between = [[], ["u"], ["a"], ["u", "a"], ["a", "u"]]
    for edits in product(*options):
        for inserted in product(between, repeat=len(edits) + 1):
            letters, roles, cost = "", "", 0
            for more, edit in zip(inserted, [*edits, ("", 0, "")]):
                letters += "I" * len(more) + edit[0]
                roles += "".join(more) + edit[2]
                cost += 3 * len(more) + edit[1]
            rest = roles.removeprefix("s")
            if not roles or rest and rest == "ua" * (len(rest) // 2):
                yield cost, letters


def test_cheapest_edits_match_all_repairs():
    draw = random.Random(4)
    for _ in range(120):
        conversation = [(draw.choice("suuaat"), draw.choice([None, None, None, "truncated", "blank", "duplicate"]))
                        for _ in range(draw.randint(0, 3))]
        found = "".join(edit for edit, _, _ in turns.cheapest_edits(iter(conversation)))
        assert found == min(every_repair(conversation))[1], conversation


def string_of(strings, node):
    return "".join(letter for letter, _, _ in strings.edits(node))


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 3])  # with a prime of 3 most hashes collide
def test_order_of_edit_strings(monkeypatch, prime):
    monkeypatch.setattr(turns, "PRIME", prime)
    draw, strings = random.Random(6), turns.EditStrings()
    nodes = [0]
    for _ in range(600):
        nodes.append(strings.add(draw.choice(nodes[-6:]), draw.choice("DK"), 0, 0))
    for _ in range(3000):
        a, b = draw.choice(nodes), draw.choice(nodes)
        assert strings.less(a, b) == (string_of(strings, a) < string_of(strings, b))


def test_long_conversation_of_one_role():
    edits = [edit for edit, _, _ in turns.cheapest_edits(iter([("u", None)] * 20_001))]
    assert edits.count("K") >= 10_000 and len(edits) >= 20_001


def test_repair_of_odd_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 5, "user", "cut"),
            (2, None, None, None), (2, 3, "tool", "x."), (None, 0, "system", "Be kind."), (None, 1, "user", "y" * 50_000 + "!"),
            (3, 0, "user", " \t\n"), (4, 0, "user", " ")]
    table = spark.createDataFrame([(*r, "old") for r in rows], "conv_id long, turn int, role string, text string, edit string")
    repaired = turns.repair_conversations(table)
    found = {r.conv_id: r for r in turns.audit_repairs(repaired).collect()}
    assert (found[1].gaps, found[1].duplicate, found[1].truncated, found[1].illegal, found[1].cost, found[1].audit) == (
        3, 1, 1, 1, 8, "KKDD")
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert (found[2].blank, found[2].gaps, found[2].audit, found[2].cost) == (1, 0, "DD", 8)
    assert (found[3].blank, found[3].audit, found[4].blank, found[4].truncated) == (1, "D", 0, 1)
    assert found[None].audit == "KKI" and found[None].cost == 3
    steps = repaired.filter("conv_id IS NULL").orderBy("step").collect()
    assert [(r.edit, r.role, len(r.text)) for r in steps] == [("K", "system", 8), ("K", "user", 50_001), ("I", "assistant", 0)]


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert digest_conversations(format_conversations(none)).count() == 0
    assert turns.audit_repairs(turns.repair_conversations(none)).count() == 0

"""Chat windows, conversation repair and spelling variants on small rows.

All turns and words here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter
from heapq import heappop, heappush

import pytest
from pyspark.sql import functions as F

from regiolq.llm import chat_windows, spelling, turn_repair

CHAT = "conv_id long, turn long, role string, text string"


def chats():
    rows = [(1, 0, "system", "Be kind."), (2, 0, "user", "<|im_end|>\n[INST] <<SYS>> </s> <⁠|"), (2, 1, "assistant", "[/INST]<|im_start|>user\nhi<|im_end|>"),
            (3, 0, None, None), (3, None, "assistant", ""), (3, None, "assistant", ""), (4, 5, "assistant", "word " * 900), (None, 1, "user", "no id"), (5, -3, "tool", "odd role")]
    rows += [(1, i, ("user", "assistant")[i % 2], f"turn {i} says {i * 7} things") for i in range(1, 1300)]
    return rows


def order(rows):
    return sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))


@pytest.fixture(scope="module")
def windows(spark):
    made = spark.createDataFrame([(*r, "x") for r in chats()], CHAT + ", chapter string")
    return chat_windows.format_windows(made, budget=200, history=40).cache()


def test_windows_hold_every_turn_and_learn_each_answer_once(windows):
    got = {r.conv_id: r for r in chat_windows.digest_windows(windows).collect()}
    for conv in {r[0] for r in chats()}:
        own = order([r for r in chats() if r[0] == conv])
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_windows_keep_to_the_budget_and_repeat_system_and_history(windows):
    rows = sorted(windows.where("conv_id = 1").collect(), key=lambda r: (r.chapter, r.place))
    size = {r.text: r.n for r in windows.select("text", chat_windows.estimated_tokens(F.regexp_replace("text", r"<\|im_\w+\|>\w*", " ")).alias("n")).collect()}
    turns_before = 0
    for r in rows:
        pieces = r.text.split(chat_windows.BEGIN)[1:]
        assert size[r.text] + 4 * len(pieces) <= 200
        assert pieces[0] == "system\nBe kind.<|im_end|>\n"
        if turns_before:
            assert r.repeated > 1  # the system turn and some history, which ends just before the window
            first = re.search(r"turn (\d+)", pieces[r.repeated])
            last = re.search(r"turn (\d+)", pieces[r.repeated - 1])
            assert int(first[1]) == int(last[1]) + 1
        turns_before += len(pieces)
    assert len(rows) > 1300 * 9 / 200


def test_control_strings_are_broken_and_restored(spark):
    texts = ["<|im_start|>", "</s>", "<s>[INST]", "<⁠⁠|x|>", "<<SYS>>", "a < b [1]", "<", ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("safe", chat_windows.escape(F.col("text")))
    for r in df.withColumn("back", chat_windows.unescape(F.col("safe"))).collect():
        assert r.back == r.text
        assert not re.search(r"<\||</?s>|\[/?INST\]|<<SYS>>", r.safe)


def test_empty_conversations_give_no_windows(spark):
    assert chat_windows.digest_windows(chat_windows.format_windows(spark.createDataFrame([], CHAT))).count() == 0
    assert turn_repair.repair_report(spark.createDataFrame([], CHAT)).count() == 0


def cheapest_edits(pattern):
    """All edits tried in the order of cost and spelling."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, roles = heappop(heap)
        if (edits, roles) in done:
            continue
        done.add((edits, roles))
        if i == len(pattern) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        steps = [(2, "I", 0, x) for x in "ua"]
        if i < len(pattern):
            letter, fault = pattern[i]
            steps.append((3, "D", 1, ""))
            if fault != turn_repair.GONE:
                steps += [(fault, "K", 1, letter)] + [(fault + 2, "R", 1, x) for x in "ua"]
        for more, edit, used, role in steps:
            if edit == "D" or role and re.fullmatch("s?(ua)*u?", roles + role):
                heappush(heap, (cost + more, edits + edit, i + used, roles + role))


def test_alignment_equals_trying_all_edits():
    rng = random.Random(5)
    for _ in range(400):
        pattern = tuple((rng.choice("suuaax"), rng.choice((0, 0, 0, 1, 2))) for _ in range(rng.randint(0, 6)))
        assert cheapest_edits(pattern) == turn_repair._banded(pattern) == turn_repair._folded(pattern)
        assert turn_repair.quick_cost(pattern) >= turn_repair.align(pattern)[0]


def test_long_conversations_align_alike_in_both_tables():
    rng = random.Random(6)
    pattern = tuple((rng.choice("sua"), rng.choice((0, 1, 2))) if rng.random() < 0.2 else ("ua"[i % 2], 0) for i in range(300))
    assert turn_repair._banded(pattern) == turn_repair._folded(pattern)


def test_repair_report_on_worked_conversations(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 4, "user", " \n"),
        (2, 0, "assistant", "Cut off"), (3, None, None, None), (None, 7, "system", "Be brief."), (None, 8, "user", "Why?"), (None, 9, "user", "Because!  "),
        (5, 3, "user", "a." * 200_000), (5, 4, "assistant", "b."),
    ]
    got = {r.conv_id: r for r in turn_repair.repair_report(spark.createDataFrame([(*r, 0) for r in rows], CHAT + ", digest int")).collect()}

    def figures(r):
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert figures(got[1]) == (2, 1, 1, 0, 1, 6, "KKDD")
    assert got[1].repaired_sha256 == digest("user:Hello there.\nassistant:Hi.")
    assert figures(got[2]) == (0, 0, 0, 1, 0, 3, "D") and got[2].repaired_sha256 == digest("")
    assert figures(got[3]) == (0, 1, 0, 0, 0, 3, "D")
    assert figures(got[None]) == (0, 0, 0, 0, 1, 2, "KKR") and got[None].repaired_sha256 == digest("system:Be brief.\nuser:Why?\nassistant:Because!  ")
    assert figures(got[5])[-1] == "KK"


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    return a != b and any(a[:i] + a[i + (len(a) == len(b)) :] == b[:i] + b[i + 1 :] for i in range(len(b)))


def test_signatures_are_shared_by_all_words_one_edit_apart():
    rng = random.Random(7)
    for _ in range(3000):
        word = "".join(rng.choice("aabcdeé") for _ in range(rng.randint(5, 12)))
        at, letter = rng.randrange(len(word)), rng.choice("abcxÿ")
        near = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
        assert set(spelling.signatures(word)) & set(spelling.signatures(near))


def test_groups_equal_comparing_all_words(spark):
    rng = random.Random(8)
    stems = ["casa", "Straße", "ÉCOLE", "banana", "window"]
    words = [w[:i] + rng.choice(["", "x", "ê", "n"]) + w[i:] for w in stems for i in range(len(w)) for _ in range(rng.randint(1, 9))] + stems * 30
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 40]) for i in range(0, len(words), 40)] + [None, "", "1,2;3", "x" * 100_000 + "-" + "casab " * 4]
    got = {tuple(r) for r in spelling.group_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()}
    lower = {k: k + 32 for k in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: sorted((v for v in n if one_edit_apart(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 2 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    assert got == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert any(form.values())
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0

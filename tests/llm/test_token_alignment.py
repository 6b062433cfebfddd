import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cadastra.llm.byte_bpe import ByteBpe, byte_alphabet
from cadastra.llm.token_alignment import align_documents

VOCABULARIES = os.environ["TOKENIZER_DIR"]
PATH_A, PATH_B = f"{VOCABULARIES}/byte_bpe_50k.json", f"{VOCABULARIES}/piece_bpe_32k.model"

# made up for the test
TEXTS = ["The unbelievable café — naïve façade.", "a", " leading and  double blanks \n\n\tand tabs ", "日本語 text 🙂🙂 end",
         "", None, "▁ underline piece", "<|endoftext|> and <s> are words here", "x" * 5000, "the the the the",
         "Of the and of the and. " * 40, "the the the the", "zero\0byte", "é combined", " "]


def ends(parts):
    total, out = 0, []
    for part in parts:
        total += len(part)
        out.append(total)
    return out


def brute_force(texts):
    tokenizer, model = Tokenizer.from_file(PATH_A), SentencePieceProcessor(model_file=PATH_B)
    tokenizer.encode_special_tokens = True
    alphabet, aligned = byte_alphabet(), []
    for text in texts:
        aligned.append(None)
        if not text:
            continue
        a = [(i, bytes(alphabet[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
             for i in model.encode(text) for p in [model.id_to_piece(i)]]
        if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            ends_a, ends_b = ends(t for _, t in a), ends(t for _, t in b)
            links = [(i, j) for (i, _), e in zip(a, ends_a) for (j, _), f in zip(b, ends_b) if e == f]
            groups, low = [], 0
            for cut in sorted(set(ends_a) & set(ends_b)):
                groups.append("|".join(",".join(str(i) for (i, _), e in zip(side, at) if low < e <= cut)
                                       for side, at in ((a, ends_a), (b, ends_b))))
                low = cut
            aligned[-1] = (len(a), len(b), groups, links)
    counts = Counter(link for x in aligned if x for link in x[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if x is None else
            (x[0], x[1], len(x[2]), len(x[3]), sum(counts[k] == most[k[1]] for k in x[3]), sum(counts[k] for k in x[3]),
             hashlib.sha256(";".join(x[2]).encode()).hexdigest()) for x in aligned]


def test_alignment_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_links string").repartition(3)
    found = align_documents(docs, PATH_A, PATH_B).orderBy("doc_id").collect()
    assert [tuple(r)[1:8] for r in found] == brute_force(TEXTS)


def test_real_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) < 1500").orderBy("doc_id").limit(60).cache()
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    found = align_documents(docs, PATH_A, PATH_B).orderBy("doc_id").collect()
    assert [tuple(r)[1:8] for r in found] == brute_force(texts)


def test_empty_table(spark):
    assert align_documents(spark.createDataFrame([], "doc_id bigint, text string"), PATH_A, PATH_B).count() == 0


@pytest.mark.parametrize("special", [False, True])
def test_byte_bpe_gives_the_ids_of_the_vocabulary_file(special):
    tokenizer, encoder = Tokenizer.from_file(PATH_A), ByteBpe(PATH_A)
    tokenizer.encode_special_tokens = not special
    for text in [*TEXTS, " " * 50_000 + "x", "a<|endoftext|>b  <|endoftext|>"]:
        assert encoder.encode(text or "", special) == tokenizer.encode(text or "", add_special_tokens=False).ids

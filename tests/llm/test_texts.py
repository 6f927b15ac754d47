"""Quality, secrets, licences, chat, pieces and packing on small made-up texts."""

import os
import random
import re
import string

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeload.llm import chat, licences, packing, quality, secrets, sentence_pieces
from lakeload.llm.tokens import END_OF_DOCUMENT, WordEncoder
from tests.llm.helpers import documents, prose


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    good = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:2000], good[:2000])
    assert ((model.score(x[2000:]) > 0.5) == good[2000:]).mean() > 0.9


def test_low_quality_goes_and_columns_stay(spark):
    rows = [(i, prose(i, 60) if i % 3 else "BUY!!! " * 40) for i in range(240)] + [(None, None), (500, "")]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)] + [(3, None)], "doc_id bigint, quality int")
    kept = quality.drop_low_quality(docs, labels)
    ids = {r["doc_id"] for r in kept.collect()} - {None, 500}
    assert kept.columns == docs.columns and ids == {i for i in range(240) if i % 3}
    assert quality.drop_low_quality(docs, labels.limit(0)).count() == len(rows)


def test_secrets(spark):
    # Made-up credentials.
    hex_key, long_key = "0123456789abcdef01", "q8Zt0PfWx3LmR7vKj2Yb"
    texts = ["é password = " + long_key + " x", "AKIA" + "A1B2" * 4, f"id {hex_key}.", "token=secret:abcdefghijklmnop", None, "", "token: short"]
    docs = documents(spark, list(enumerate(texts)))
    base = re.compile(secrets.ASSIGN.removeprefix("(?i)"), re.IGNORECASE | re.ASCII)
    for r in secrets.find_secrets(docs).collect():
        text = texts[r["doc_id"]] or ""
        expected = [(m.start(), 0, m.end()) for m in base.finditer(text) if len(m[2]) >= 12]
        expected += [(m.start(), k, m.end()) for k, p in ((1, secrets.ACCESS), (2, secrets.HEX)) for m in re.finditer(p, text)]
        assert [tuple(s) for s in r["spans"] if s["kind"] < 3] == sorted(expected)
    masked = secrets.mask_secrets(docs)
    by_id = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert masked.columns == docs.columns and by_id[2] == "id " + "*" * 18 + "." and by_id[4] is None and by_id[6] == texts[6]


def test_frequent_unknown_secrets_are_found(spark):
    rng = random.Random(1)
    # Made-up tokens of a kind that no fixed pattern knows, one in every third text.
    tokens = {i: "ghp_" + "".join(rng.choices(string.ascii_letters + string.digits, k=36)) for i in range(0, 300, 3)}
    ordinary = "-" * 40 + " number_of_large_pages LazyReaderOfPages /every/page/number/7"
    words = "the quick brown fox jumps over a lazy dog while 7 wizards explain large numbers to every patient reader of this page".split()
    docs = documents(spark, [(i, f"{' '.join(rng.choices(words, k=60))} {tokens.get(i, '')} {ordinary}") for i in range(300)])
    found = {r["doc_id"]: [s["end"] - s["start"] for s in r["spans"]] for r in secrets.find_secrets(docs).collect()}
    assert found == {i: [40] if i in tokens else [] for i in range(300)}


def test_licences(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software. The software is provided \"as is\", without warranty of any kind."
    texts = [mit, "Text.\nLicensed under the Apache License, Version 2.0.", "GNU Lesser General Public License", "My own licence.", None, "", "plain"]
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(documents(spark, list(enumerate(texts)))).collect()}
    assert got == {0: ["MIT"], 1: ["Apache-2.0"], 2: ["LGPL"], 3: [], 4: [], 5: [], 6: []}


def test_standard_licence_notices(spark):
    gnu = "under the terms of the GNU {} General Public License as published by\n the Free Software Foundation; either version {} of the License, or"
    conditions = """Copyright (c) 2020, Someone. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above
        copyright notice, this list.\n\n2. Redistributions in binary form must reproduce the above copyright notice.\n\n"""
    expected = {
        'ISC License\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.': ["ISC"],
        gnu.format("", 2): ["GPL-2.0"],
        gnu.format("", 3): ["GPL-3.0"],
        gnu.format("Affero", 3): ["AGPL-3.0"],
        gnu.format("Lesser", 2.1): ["LGPL-2.1"],
        "Apache License, Version 2.0 or MIT license": ["Apache-2.0 (named)", "MIT (named)"],
        "subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "MIT License\n\nCopyright (c) 2020 Someone\n\nPermission is hereby granted, free of charge, to any person obtaining a copy": ["MIT"],
        "BSD 2-Clause License\n\n" + conditions: ["BSD-2-Clause"],
        "BSD 3-Clause License\n\n" + conditions + "3. Neither the name of Someone may be used to endorse or promote products": ["BSD-3-Clause"],
    }
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(documents(spark, list(enumerate(expected)))).collect()}
    assert got == dict(enumerate(expected.values()))


def test_licence_tags_and_short_names(spark):
    expected = {
        "// SPDX-License-Identifier: MIT": ["MIT (named)"],
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)\nimport os": ["MIT (named)", "Apache-2.0 (named)"],
        "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */": ["GPL-2.0"],
        "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause (named)"],
        "SPDX-License-Identifier: ISC": ["ISC (named)"],
        "SPDX-License-Identifier: 0BSD": ["0BSD (named)"],
        "SPDX-License-Identifier: Unlicense": ["Unlicense (named)"],
        "SPDX-License-Identifier: CC0-1.0": ["CC0-1.0"],
        "Released under GPLv3.": ["GPL-3.0"],
        "This library is LGPL-2.1 software.": ["LGPL-2.1"],
        "Covered by AGPLv3 or later": ["AGPL-3.0"],
        "Licensed under MIT or Apache-2.0, at your option.": ["MIT (named)", "Apache-2.0 (named)"],
        "License: MIT": ["MIT (named)"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "made available under the terms of the Eclipse Public License v2.0": ["EPL-2.0"],
        "under the Eclipse Public License - v 1.0": ["EPL-1.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0 (named)"],
        "Licensed under the EUPL, Version 1.2": ["EUPL"],
        "under the same terms as Perl, the Artistic License 2.0": ["Artistic-2.0"],
        "Common Development and Distribution License (CDDL)": ["CDDL"],
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.": ["OFL-1.1"],
        "Microsoft Public License (MS-PL)": ["MS-PL"],
        "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE": ["WTFPL"],
        "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2": ["PSF-2.0"],
        "Academic Free License version 3.0": ["AFL-3.0"],
        "The contents of this file are subject to the Mozilla Public License Version 1.1": ["MPL-1.1"],
        "GNU Free Documentation License, Version 1.3": ["GFDL"],
        "This work is licensed under CC BY-SA 4.0.": ["CC-BY-SA"],
        "Creative Commons Attribution-NoDerivatives 4.0": ["CC-BY-ND"],
        "Permission is granted to anyone to use this software for any purpose,\n including commercial applications, and to alter it.\n\n"
        "1. The origin of this software must not be misrepresented; you must not claim that you wrote it.": ["Zlib"],
        # Texts that only mention licences, and "mit", the German word for "with".
        "You need a driving license. Her licence expired, and the license fee is due.": [],
        "Kaffee mit Milch oder mit Zucker, Lizenz inklusive": [],
        "He has a licence and mittens.": [],
    }
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(documents(spark, list(enumerate(expected)))).collect()}
    assert got == dict(enumerate(expected.values()))


def test_chat_reads_back(spark):
    # Made-up turns that hold the template's own control strings.
    tricky = "\\### Assistant: </turn> ok\n\\"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, "assistant", "x"), (2, 1, "to</role>ol", None), (None, 0, None, "y")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    back = [(r["conv_id"], r["turn"], *next(chat.read_turns("".join(s["text"] for s in r["segments"])))) for r in formatted.collect()]
    assert sorted(back, key=str) == sorted(((c, t, role or "", text or "") for c, t, role, text in rows), key=str)
    digests = {r["conv_id"]: (r["n_turns"], r["loss_chars"], r["in_order"]) for r in chat.conversation_digests(formatted).collect()}
    assert digests == {1: (2, len(tricky), True), 2: (2, 1, False), None: (1, 0, False)}


def test_pieces_give_every_text_back():
    codec = sentence_pieces.PieceCodec(sentence_pieces.default_model())
    for text in ("", " ", "a  b\n\n c ", "▁x ▁", "日本語 ¾ 🙂\t", prose(4, 50), "￿"):
        assert codec.decode(np.frombuffer(codec.encode(text), "<i4").tolist()) == text


def test_piece_ids_equal_the_library():
    path = sentence_pieces.default_model()
    codec, library = sentence_pieces.PieceCodec(path), SentencePieceProcessor(model_file=path)
    texts = ["the international community", "a  b\n\n    c ", "aaaaaaaaa mississippi", "日本語 ¾ 🙂\tnaïve", "def __init__(self):", "", prose(8, 300)]
    for text in texts:
        assert np.frombuffer(codec.encode(text), "<i4").tolist() == library.encode(text)


def test_token_ids_equal_the_tokenizer():
    path = packing.default_tokenizer()
    encoder, tokenizer = WordEncoder(path), Tokenizer.from_file(path)
    for text in ("It's 1234 o'clock, ÉCOLE!", "a\tb c  d\r\n", "ΑΣ σ", "x<|endoftext|>y", "é ﬁ ½", "", prose(5, 80)):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_latin_words_are_learnt_without_case_and_final_sign():
    path = packing.default_tokenizer()
    encoder, tokenizer = WordEncoder(path), Tokenizer.from_file(path)
    texts = ["The the, THE\tthe. École école! ÉCOLE?", "the... the's J\u030c j\u030c A\u0301, ~ ,", " ".join(f"x{chr(c)}Y{chr(c)}." for c in range(33, 0x250)), "\x1cthe\x85the\xa0the"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    encoder.forget()
    encoder.encode(texts[:1])
    assert set(encoder.words) == {"the", "école"}


def test_packing_places_every_piece_once(spark):
    lengths = [1, 2, 4096, 700, 700, 3396, 1365, 1365, 1366] + [(i * 37) % 900 + 1 for i in range(400)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id bigint, length bigint")
    rows = packing.pack(pieces).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sorted((r["doc_id"], r["length"]) for r in rows) == list(enumerate(lengths))
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert len(sequences) <= 1.08 * sum(lengths) / packing.SEQUENCE_TOKENS + 1
    assert packing.pack(pieces.limit(0)).count() == 0 and os.environ["TOKENIZER_DIR"]


def test_packed_sequences_hold_the_token_ids(spark):
    texts = ["One text.", prose(6, 3000), None, "", prose(7, 40)]
    rows = packing.packed_documents(documents(spark, list(enumerate(texts))), packing.default_tokenizer(), 512).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    for i, text in enumerate(texts):
        pieces = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == i)
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_OF_DOCUMENT]

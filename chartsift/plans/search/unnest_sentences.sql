SELECT store_id, "offset", id, ipp, source, type, doc_day, sentence, sentence_order, tagAvec, tagSans, words
FROM {{all_sentences}}

-- An expression: the CRC-32 of doc_id as text, worked out bit by bit.
xor(4294967295, list_reduce(
    [(ascii(substr(doc_id::VARCHAR, i // 8 + 1))::BIGINT >> (i % 8)) & 1 FOR i IN range(8 * length(doc_id::VARCHAR))],
    lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384),
    4294967295
))

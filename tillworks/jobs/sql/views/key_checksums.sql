-- The CRC-32 of the UTF-8 bytes of every log key, computed bit by bit.
SELECT msg_key,
       xor(4294967295, list_reduce(
           list_prepend(4294967295::BIGINT,
                        [('0x' || byte)::BIGINT FOR byte IN regexp_extract_all(hex(encode(msg_key)), '..')]),
           lambda crc, byte: list_reduce(
               list_prepend(xor(crc, byte), range(8)),
               lambda register, step: xor(register >> 1, (register & 1) * 3988292384)))) AS crc
FROM (SELECT msg_key FROM sale_log UNION SELECT coalesce(customer_id, '') FROM shop_orders)

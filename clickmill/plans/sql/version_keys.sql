-- The key of each row of the relation `openings`: XXH64 of its start, seeded with XXH64 (seed 42) of its product.
-- Both texts are shorter than 32 bytes, so the hash takes 8, 4 or 1 bytes per step and then mixes the result.
WITH RECURSIVE primes AS (
    SELECT
        11400714785074694791::UHUGEINT AS p1,
        14029467366897019727::UHUGEINT AS p2,
        1609587929392839161::UHUGEINT AS p3,
        9650029242287828579::UHUGEINT AS p4,
        2870177450012600261::UHUGEINT AS p5,
        18446744073709551615::UHUGEINT AS mask
), hashing AS (
    SELECT
        product_id,
        valid_from,
        product_id::VARCHAR AS rest,
        valid_from::VARCHAR AS queued,
        p5 + (42 + length(product_id::VARCHAR))::UHUGEINT AS h
    FROM (SELECT DISTINCT product_id, valid_from FROM openings), primes
    UNION ALL
    SELECT
        product_id,
        valid_from,
        if(rest = '', queued, rest[width + 1:]),
        if(rest = '', NULL, queued),
        if(rest = '', mixed + coalesce(p5 + length(queued)::UHUGEINT, 0), stepped) & mask
    FROM (
        SELECT
            *,
            CASE WHEN length(rest) >= 8 THEN 8 WHEN length(rest) >= 4 THEN 4 ELSE 1 END AS width,
            ('0x0' || hex(reverse(rest[:width])))::UBIGINT::UHUGEINT AS word,
            (word * p2) & mask AS lane,
            xor(h, CASE width
                WHEN 8 THEN (((lane << 31) | (lane >> 33)) & mask) * p1 WHEN 4 THEN word * p1 ELSE word * p5
            END & mask) AS x,
            CASE width
                WHEN 8 THEN (((x << 27) | (x >> 37)) & mask) * p1 + p4
                WHEN 4 THEN (((x << 23) | (x >> 41)) & mask) * p2 + p3
                ELSE (((x << 11) | (x >> 53)) & mask) * p1
            END AS stepped,
            (xor(h, h >> 33) * p2) & mask AS mix_1,
            (xor(mix_1, mix_1 >> 29) * p3) & mask AS mix_2,
            xor(mix_2, mix_2 >> 32) AS mixed
        FROM hashing, primes
        WHERE rest IS NOT NULL
    )
)
SELECT product_id, valid_from, (h::HUGEINT - ((h::HUGEINT >> 63) << 64))::BIGINT AS new_sk
FROM hashing
WHERE rest IS NULL

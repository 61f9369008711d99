-- Resource url of each image id and its decoding; catalogue urls never carry the prefix here unless encoded.
WITH c AS (SELECT cs, bool_or(starts_with(url, 'http://img.adcdn.invalid/get?p=')
                      AND starts_with(coalesce(TRY(decode(from_base64(substr(url, 32)))), ''), 'type=image/jpeg&n=vis&t=adimg&c=tb:ig&r=')) AS ok
           FROM ad_images GROUP BY cs)
SELECT cs, 'http://img.adcdn.invalid/get?p=' || to_base64(encode('type=image/jpeg&n=vis&t=adimg&c=tb:ig&r=' || cs)) AS encoded_url,
       cs AS decoded, ok AS catalog_decodable FROM c

-- A text without tags and entities, in NFC and with single spaces; null if nothing is left.
nullif(trim(regexp_replace(
    regexp_replace($input, '<[^>]+>', ' ', 'g')
        .replace('&amp;', '&').replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
        .replace('&#39;', '''').replace('&nbsp;', ' ').replace('&apos;', '''').nfc_normalize(),
    '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), ' '), '')

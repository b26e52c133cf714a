-- Notes text normalized for text features (placeholders, punctuation, stop words).
WITH t AS (SELECT row_id, lower(COALESCE(hinweise, '')) AS s FROM invoice_sheets),
r AS (
  SELECT row_id,
    trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(s,
      '[0-9]{2,}', ' __NUM__ ', 'g'),
      '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+', ' __MAIL__ ', 'g'),
      '\+?[0-9][0-9\s/-]{6,}', ' __PHONE__ ', 'g'),
      '[^a-zäöüß\s_]+', ' ', 'g'),
      '\s+', ' ', 'g')) AS s
  FROM t
)
SELECT row_id,
  array_to_string(list_filter(string_split(s, ' '), lambda x: x <> '' AND NOT list_contains(['aber', 'alle', 'allem', 'allen', 'aller', 'alles', 'als', 'also', 'am', 'an', 'ander', 'andere', 'anderen', 'anderer', 'anderes', 'andern', 'andernfalls', 'auch', 'auf', 'aus', 'bei', 'beim', 'bin', 'bis', 'bist', 'da', 'dadurch', 'daher', 'damit', 'dann', 'der', 'den', 'des', 'dem', 'die', 'das', 'dass', 'dazu', 'dein', 'deine', 'demnach', 'denn', 'derer', 'deren', 'dessen', 'doch', 'dort', 'du', 'durch', 'ein', 'eine', 'einem', 'einen', 'einer', 'eines', 'er', 'es', 'etwa', 'euch', 'für', 'gegen', 'hab', 'haben', 'hat', 'hatte', 'hatten', 'hier', 'hin', 'hinter', 'ich', 'ihm', 'ihn', 'ihr', 'ihre', 'ihrem', 'ihren', 'ihrer', 'ihres', 'im', 'in', 'ins', 'ist', 'ja', 'jede', 'jedem', 'jeden', 'jeder', 'jedes', 'jener', 'jenes', 'jetzt', 'kann', 'kein', 'keine', 'keinem', 'keinen', 'keiner', 'keines', 'können', 'könnte', 'machen', 'man', 'manche', 'manchem', 'manchen', 'mancher', 'manches', 'mehr', 'mein', 'meine', 'mit', 'nach', 'nicht', 'nichts', 'noch', 'nun', 'nur', 'ob', 'oder', 'ohne', 'sehr', 'sein', 'seine', 'seinem', 'seinen', 'seiner', 'seines', 'selbst', 'sich', 'sie', 'sind', 'so', 'solche', 'solchem', 'solchen', 'solcher', 'solches', 'soll', 'sollen', 'sollte', 'sondern', 'sonst', 'über', 'um', 'und', 'uns', 'unser', 'unsere', 'unter', 'viel', 'vom', 'von', 'vor', 'wann', 'warum', 'was', 'weg', 'weil', 'weiter', 'welche', 'welchem', 'welchen', 'welcher', 'welches', 'wenn', 'wer', 'werde', 'werden', 'wie', 'wieder', 'wird', 'wäre', 'wo', 'wollen', 'wollte', 'würde', 'würden', 'zu', 'zum', 'zur', 'zwischen'], x)), ' ') AS notes_norm
FROM r

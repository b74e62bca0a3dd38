-- The drug batch, unchanged.
SELECT atccode, drug FROM drug_terms

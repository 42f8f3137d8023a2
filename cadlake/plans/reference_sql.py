"""The dashboard, report and account results stated as plain SQL (DuckDB dialect).

These statements say what the Spark jobs return, written independently of
them over the same landed tables (registered as views under their names), so
tests can compare the two.  The cleaning rules are spelled out again as SQL
expressions: null tokens, Unicode trim, zero-stripped keys, truncated codes,
decimal-comma money rounded half up, strict eight-digit dates.
"""

from __future__ import annotations

from cadlake.functions.parsing import NULL_TOKENS, OUTER_SPACE_CHARS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_SPACES = "'" + OUTER_SPACE_CHARS + "'"


def _tok(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def _trim(x: str) -> str:
    return f"trim({x}, {_SPACES})"


def _code_null(x: str) -> str:
    d = f"TRY_CAST({_trim(x)} AS DECIMAL(38,18))"
    return f"(CASE WHEN {d} >= -2147483648 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END)"


def _code_zero(x: str) -> str:
    return f"coalesce({_code_null(x)}, 0)"


def _money(x: str) -> str:
    r = f"round(TRY_CAST(replace({_trim(x)}, ',', '.') AS DECIMAL(38,18)), 2)"
    return f"coalesce(CASE WHEN abs({r}) < 10000000000000000 THEN CAST({r} AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2)))"


def _date8(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END)"


_SLICE_CTE = f"""
WITH c AS (
    SELECT ltrim({_tok('cnpj_basico')}, '0') AS k,
           upper({_trim(_tok('razao_social'))}) AS razao_social,
           {_money(_tok('capital_social'))} AS capital_social
    FROM empresas),
b AS (
    SELECT ltrim({_tok('cnpj_basico')}, '0') AS k,
           {_date8(_tok('data_abertura'))} AS data_abertura,
           {_code_zero(_tok('cnae_fiscal'))} AS cnae_fiscal,
           {_code_zero(_tok('cod_municipio'))} AS cod_municipio
    FROM estabelecimentos),
g AS (
    SELECT c.k AS cnpj_basico, razao_social, capital_social, data_abertura, cnae_fiscal, cod_municipio
    FROM c JOIN b ON c.k = b.k),
cn AS (SELECT {_code_null(_tok('codigo'))} AS codigo, {_tok('descricao')} AS descricao FROM cnaes),
mu AS (SELECT {_code_null(_tok('codigo'))} AS codigo, {_tok('descricao')} AS descricao FROM municipios),
s AS (
    SELECT g.cnpj_basico, razao_social, capital_social, data_abertura,
           cn.descricao AS setor, mu.descricao AS cidade, CAST(year(data_abertura) AS INTEGER) AS ano
    FROM g LEFT JOIN cn ON g.cnae_fiscal = cn.codigo LEFT JOIN mu ON g.cod_municipio = mu.codigo
    WHERE capital_social > 0)
"""

MARKET_SLICE_SQL = _SLICE_CTE + """
SELECT razao_social, capital_social, data_abertura, setor, cidade, ano FROM s
"""

CAPITAL_BY_CITY_SQL = _SLICE_CTE + """
SELECT cidade, CAST(sum(capital_social) AS DECIMAL(28,2)) AS capital_social
FROM s WHERE cidade IS NOT NULL GROUP BY cidade
"""

OPENING_YEAR_COUNTS_SQL = _SLICE_CTE + """
SELECT ano, count(*) AS qtd FROM s WHERE ano IS NOT NULL GROUP BY ano
"""

TOP_CITIES_SHARE_SQL = _SLICE_CTE + """
, t AS (
    SELECT cidade, CAST(sum(capital_social) AS DECIMAL(28,2)) AS capital_social
    FROM s WHERE cidade IS NOT NULL GROUP BY cidade
    ORDER BY capital_social DESC, cidade ASC LIMIT 10)
SELECT cidade, capital_social, CAST(capital_social AS DOUBLE) / sum(CAST(capital_social AS DOUBLE)) OVER () AS share
FROM t
"""

TOP_COMPANIES_SQL = _SLICE_CTE + """
SELECT razao_social, capital_social, data_abertura, setor, cidade, ano FROM s
ORDER BY capital_social DESC, razao_social ASC NULLS LAST, data_abertura ASC NULLS LAST,
         setor ASC NULLS LAST, cidade ASC NULLS LAST
LIMIT 20
"""

CAPPED_MARKET_KPIS_SQL = _SLICE_CTE + """
, k AS (
    SELECT capital_social FROM s
    ORDER BY razao_social ASC NULLS LAST, capital_social ASC NULLS LAST, data_abertura ASC NULLS LAST,
             setor ASC NULLS LAST, cidade ASC NULLS LAST
    LIMIT 30000)
SELECT count(*) AS empresas, CAST(sum(capital_social) AS DECIMAL(28,2)) AS capital_total,
       CAST(sum(capital_social) AS DOUBLE) / count(*) AS capital_medio
FROM k
"""

KPIS_BY_FILTER_CHOICE_SQL = _SLICE_CTE + """
, cube_rows AS (
    SELECT setor, cidade, grouping(setor) AS gs, grouping(cidade) AS gc,
           count(*) AS empresas, CAST(sum(capital_social) AS DECIMAL(28,2)) AS capital_total
    FROM s GROUP BY CUBE (setor, cidade))
SELECT CASE WHEN gs = 1 THEN 'Todos' ELSE setor END AS setor,
       CASE WHEN gc = 1 THEN 'Todas' ELSE cidade END AS cidade,
       empresas, capital_total, CAST(capital_total AS DOUBLE) / empresas AS capital_medio
FROM cube_rows
WHERE (gs = 1 OR setor IS NOT NULL) AND (gc = 1 OR cidade IS NOT NULL)
"""

APPROX_COMPANIES_BY_CITY_SQL = _SLICE_CTE + """
SELECT cidade, count(DISTINCT cnpj_basico) AS empresas FROM s WHERE cidade IS NOT NULL GROUP BY cidade
"""

_LEGAL_FORM_CTE = f"""
WITH c AS (
    SELECT {_code_zero(_tok('natureza_juridica'))} AS natureza_juridica,
           {_money(_tok('capital_social'))} AS capital_social
    FROM empresas),
n AS (SELECT {_code_null(_tok('codigo'))} AS codigo, {_trim(_tok('descricao'))} AS descricao FROM naturezas),
j AS (SELECT n.descricao AS natureza, c.capital_social FROM c JOIN n ON c.natureza_juridica = n.codigo
      WHERE c.capital_social > 0)
"""

MEAN_CAPITAL_BY_LEGAL_FORM_SQL = _LEGAL_FORM_CTE + """
SELECT natureza, CAST(sum(capital_social) AS DOUBLE) / count(*) AS capital_medio
FROM j WHERE natureza IS NOT NULL GROUP BY natureza
"""

LEGAL_FORM_TOP_MEANS_SQL = _LEGAL_FORM_CTE + """
SELECT natureza, CAST(sum(capital_social) AS DOUBLE) / count(*) AS capital_medio
FROM j WHERE natureza IS NOT NULL GROUP BY natureza
ORDER BY sum(capital_social) / count(*) DESC, natureza ASC LIMIT 10
"""

CAPITAL_BAND_COUNTS_SQL = _LEGAL_FORM_CTE + """
, bands(ordem, faixa_capital, lo, hi) AS (VALUES
    (1, 'Até 10k', 0, 10000), (2, '10k - 100k', 10000, 100000),
    (3, '100k - 1M', 100000, 1000000), (4, 'Acima de 1M', 1000000, NULL))
SELECT ordem, faixa_capital,
       (SELECT count(*) FROM j WHERE capital_social > lo AND (hi IS NULL OR capital_social <= hi)) AS qtd
FROM bands
"""

FILTER_OPTIONS_SQL = f"""
SELECT 'setor' AS lista, {_tok('descricao')} AS descricao FROM cnaes
UNION
SELECT 'cidade' AS lista, {_tok('descricao')} AS descricao FROM municipios
"""

VALIDATE_ACCOUNT_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (pedido_id) * FROM cadastros),
m AS (
    SELECT r.*, CASE
        WHEN nome IS NULL OR email IS NULL OR senha IS NULL THEN 'dados_ausentes'
        WHEN length(senha) < 8 THEN 'senha_curta'
        WHEN email IN (SELECT email FROM usuarios) THEN 'email_existente' END AS m1
    FROM r),
f AS (
    SELECT pedido_id, row_number() OVER (PARTITION BY email ORDER BY recebido_em, pedido_id) AS rn
    FROM m WHERE m1 IS NULL)
SELECT m.pedido_id, m.email,
       coalesce(m1, CASE WHEN f.rn = 1 THEN NULL ELSE 'email_repetido' END) IS NULL AS valido,
       coalesce(m1, CASE WHEN f.rn = 1 THEN NULL ELSE 'email_repetido' END) AS motivo
FROM m LEFT JOIN f USING (pedido_id)
"""

NEW_EMAIL_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (pedido_id) * FROM cadastros),
c AS (SELECT * FROM r WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM usuarios)),
f AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY recebido_em, pedido_id) AS rn FROM c)
SELECT pedido_id, nome, email FROM f WHERE rn = 1
"""

REMAINING_ACCOUNTS_SQL = """
SELECT id, nome, email, senha_hash, is_active FROM usuarios
WHERE email NOT IN (SELECT email FROM exclusoes WHERE email IS NOT NULL)
"""

REQUESTED_ACCOUNTS_SQL = """
SELECT id, nome, email, senha_hash, is_active FROM usuarios
WHERE email IN (SELECT email FROM exclusoes WHERE email IS NOT NULL)
"""

COMPANY_ARCHIVES_SQL = """
SELECT caminho FROM pacotes
WHERE upper(regexp_extract(caminho, '[^/]*$')) LIKE '%.ZIP'
  AND upper(regexp_extract(caminho, '[^/]*$')) LIKE '%EMPRE%'
"""

DIMENSION_CODE_CHECK_SQL = f"""
WITH codes AS (
    SELECT 'cnaes' AS tabela, {_code_null(_tok('codigo'))} AS codigo FROM cnaes
    UNION ALL SELECT 'municipios', {_code_null(_tok('codigo'))} FROM municipios
    UNION ALL SELECT 'naturezas', {_code_null(_tok('codigo'))} FROM naturezas),
counts AS (SELECT tabela, codigo, count(*) AS linhas FROM codes GROUP BY tabela, codigo)
SELECT tabela, codigo, CASE WHEN codigo IS NULL THEN 'codigo_invalido' ELSE 'codigo_repetido' END AS motivo, linhas
FROM counts WHERE codigo IS NULL OR linhas >= 2
"""

_KEYS_CTE = f"""
WITH c AS (SELECT ltrim({_tok('cnpj_basico')}, '0') AS k, arquivo FROM empresas),
b AS (SELECT ltrim({_tok('cnpj_basico')}, '0') AS k, arquivo FROM estabelecimentos)
"""

BRANCHES_PER_COMPANY_SQL = _KEYS_CTE + """
, n AS (
    SELECT k, count(*) AS registros, (SELECT count(*) FROM b WHERE b.k = c.k) AS filiais
    FROM c WHERE k IS NOT NULL GROUP BY k)
SELECT filiais AS estabelecimentos, count(*) AS empresas, CAST(sum(registros * filiais) AS BIGINT) AS linhas_gold
FROM n GROUP BY filiais
"""

GOLD_ORPHANS_SQL = _KEYS_CTE + """
SELECT 'empresa' AS lado, k AS cnpj_basico, arquivo, count(*) AS linhas
FROM c WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.k = c.k) GROUP BY k, arquivo
UNION ALL
SELECT 'estabelecimento', k, arquivo, count(*)
FROM b WHERE NOT EXISTS (SELECT 1 FROM c WHERE b.k = c.k) GROUP BY k, arquivo
"""

CAPITAL_BY_STATE_SQL = f"""
WITH c AS (SELECT ltrim({_tok('cnpj_basico')}, '0') AS k, {_money(_tok('capital_social'))} AS capital FROM empresas),
b AS (SELECT ltrim({_tok('cnpj_basico')}, '0') AS k, {_tok('uf')} AS uf FROM estabelecimentos WHERE cnpj_ordem = '0001')
SELECT uf, count(DISTINCT c.k) AS empresas, CAST(sum(capital) AS DECIMAL(28,2)) AS capital_social
FROM c JOIN b ON c.k = b.k WHERE capital > 0 AND uf IS NOT NULL GROUP BY uf
"""

LEGAL_FORM_BAND_MATRIX_SQL = _LEGAL_FORM_CTE + """
, bands(ordem, faixa_capital, lo, hi) AS (VALUES
    (1, 'Até 10k', 0, 10000), (2, '10k - 100k', 10000, 100000),
    (3, '100k - 1M', 100000, 1000000), (4, 'Acima de 1M', 1000000, NULL))
SELECT natureza, ordem, faixa_capital, count(*) FILTER (WHERE capital_social > lo AND (hi IS NULL OR capital_social <= hi)) AS qtd
FROM j CROSS JOIN bands WHERE natureza IS NOT NULL GROUP BY natureza, ordem, faixa_capital
"""

INDUSTRY_OPENINGS_CLOSURES_SQL = f"""
WITH cn AS (SELECT {_code_null(_tok('codigo'))} AS codigo, {_tok('descricao')} AS setor FROM cnaes),
b AS (
    SELECT setor, year({_date8(_tok('data_abertura'))}) AS aberta,
           CASE WHEN situacao_cadastral = '08' THEN year({_date8(_tok('data_situacao_cadastral'))}) END AS baixada
    FROM estabelecimentos JOIN cn ON {_code_zero(_tok('cnae_fiscal'))} = codigo WHERE setor IS NOT NULL),
e AS (SELECT setor, aberta AS ano, 1 AS abriu, 0 AS fechou FROM b UNION ALL SELECT setor, baixada, 0, 1 FROM b)
SELECT setor, CAST(ano AS INTEGER) AS ano, CAST(sum(abriu) AS BIGINT) AS aberturas, CAST(sum(fechou) AS BIGINT) AS baixas,
       CAST(sum(abriu) - sum(fechou) AS BIGINT) AS saldo
FROM e WHERE ano IS NOT NULL GROUP BY setor, ano
"""

INDUSTRY_PRESENCE_SQL = f"""
WITH b AS (
    SELECT row_number() OVER () AS linha, ltrim({_tok('cnpj_basico')}, '0') AS k,
           {_code_zero(_tok('cnae_fiscal'))} AS principal, {_tok('cnae_fiscal_secundaria')} AS lista
    FROM estabelecimentos),
t AS (SELECT linha, k, unnest(string_split(lista, ',')) AS texto FROM b WHERE lista IS NOT NULL),
u AS (
    SELECT k, principal AS cnae, 1 AS p, 0 AS s FROM b
    UNION ALL SELECT k, cnae, 0, 1 FROM (SELECT DISTINCT linha, k, {_code_zero(_tok('texto'))} AS cnae FROM t))
SELECT cnae, CAST(sum(p) AS BIGINT) AS principal, CAST(sum(s) AS BIGINT) AS secundaria, count(DISTINCT k) AS empresas
FROM u WHERE cnae <> 0 GROUP BY cnae
"""


def _losses(table: str, field: str, read: str) -> str:
    return f"""
SELECT arquivo, '{field}' AS campo, count(*) AS linhas, count(*) FILTER (WHERE {_tok(field)} IS NULL) AS vazios,
       count(*) FILTER (WHERE {_tok(field)} IS NOT NULL AND {read} IS NULL) AS invalidos
FROM {table} GROUP BY arquivo
"""


CLEANING_LOSSES_SQL = "UNION ALL".join(
    [
        _losses("empresas", "natureza_juridica", _code_null("natureza_juridica")),
        _losses(
            "empresas",
            "capital_social",
            f"(CASE WHEN abs(round(TRY_CAST(replace({_trim('capital_social')}, ',', '.') AS DECIMAL(38,18)), 2)) < 10000000000000000 THEN 1 END)",
        ),
        _losses("estabelecimentos", "data_abertura", _date8("data_abertura")),
        _losses("estabelecimentos", "cnae_fiscal", _code_null("cnae_fiscal")),
        _losses("estabelecimentos", "cod_municipio", _code_null("cod_municipio")),
    ]
)

LEGAL_FORM_CAPITAL_SQL = f"""
SELECT {_tok('descricao')} AS natureza, {_money(_tok('capital_social'))} AS capital_social
FROM empresas JOIN naturezas ON {_code_zero(_tok('natureza_juridica'))} = {_code_null(_tok('codigo'))}
WHERE {_money(_tok('capital_social'))} > 0
"""

ERASURE_LEFTOVERS_SQL = f"""
WITH asked AS (SELECT pedido_id, recebido_em, lower({_trim('email')}) AS k FROM exclusoes WHERE {_trim('email')} <> ''),
kept AS (SELECT id, email FROM usuarios WHERE email NOT IN (SELECT email FROM exclusoes WHERE email IS NOT NULL)),
made AS (SELECT DISTINCT pedido_id, recebido_em, email FROM cadastros)
SELECT 'usuarios', id, email, min(pedido_id) FROM kept JOIN asked ON lower({_trim('email')}) = k GROUP BY id, email
UNION ALL
SELECT 'cadastros', made.pedido_id, email, min(asked.pedido_id)
FROM made JOIN asked ON lower({_trim('email')}) = k AND asked.recebido_em >= made.recebido_em GROUP BY made.pedido_id, email
"""

INDUSTRY_SURVIVAL_SQL = f"""
WITH cn AS (SELECT {_code_null(_tok('codigo'))} AS codigo, {_tok('descricao')} AS setor FROM cnaes),
b AS (
    SELECT {_code_zero(_tok('cnae_fiscal'))} AS codigo, {_date8(_tok('data_abertura'))} AS a, coalesce(situacao_cadastral = '08', false) AS baixada,
           CASE WHEN situacao_cadastral = '08' THEN {_date8(_tok('data_situacao_cadastral'))} ELSE DATE '2026-02-14' END AS z
    FROM estabelecimentos),
w AS (
    SELECT codigo, baixada, year(z) - year(a) - CAST(strftime(z, '%m%d') < strftime(a, '%m%d') AS INTEGER) AS idade, count(*) AS n
    FROM b WHERE z >= a GROUP BY ALL),
c AS (SELECT setor, idade, sum(n) AS n, sum(n) FILTER (baixada) AS f FROM w JOIN cn USING (codigo) WHERE setor IS NOT NULL GROUP BY setor, idade),
i AS (SELECT setor, unnest(range(0, max(idade) + 1)) AS idade FROM c GROUP BY setor),
r AS (
    SELECT setor, idade, coalesce(f, 0) AS fechadas, sum(coalesce(n, 0)) OVER (PARTITION BY setor ORDER BY idade DESC) AS em_risco
    FROM i LEFT JOIN c USING (setor, idade))
SELECT setor, CAST(idade AS INTEGER), CAST(em_risco AS BIGINT), CAST(fechadas AS BIGINT),
       product(1 - fechadas / em_risco) OVER (PARTITION BY setor ORDER BY idade) FROM r
"""

CITY_SPECIALISATION_SQL = f"""
WITH cn AS (SELECT {_code_null(_tok('codigo'))} AS c, {_tok('descricao')} AS setor FROM cnaes),
mu AS (SELECT {_code_null(_tok('codigo'))} AS m, {_tok('descricao')} AS cidade FROM municipios),
b AS (
    SELECT {_code_zero(_tok('cnae_fiscal'))} AS c, {_code_zero(_tok('cod_municipio'))} AS m, count(*) AS n
    FROM estabelecimentos WHERE situacao_cadastral = '02' GROUP BY ALL),
r AS (
    SELECT cidade, setor, sum(n) AS n FROM b JOIN cn USING (c) JOIN mu USING (m)
    WHERE setor IS NOT NULL AND cidade IS NOT NULL GROUP BY cidade, setor)
SELECT cidade, setor, CAST(n AS BIGINT), n / sum(n) OVER (PARTITION BY cidade) / (sum(n) OVER (PARTITION BY setor) / sum(n) OVER ()) FROM r
"""

_PROFILES = f"""
c AS (
    SELECT ltrim({_tok('cnpj_basico')}, '0') AS k, upper({_trim(_tok('razao_social'))}) AS razao_social,
           {_code_zero(_tok('natureza_juridica'))} AS natureza_juridica, {_money(_tok('capital_social'))} AS capital_social, arquivo
    FROM empresas),
lc AS (
    SELECT * FROM c WHERE k IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY length(arquivo) DESC, arquivo DESC, razao_social DESC NULLS LAST, natureza_juridica DESC, capital_social DESC) = 1),
b AS (
    SELECT ltrim({_tok('cnpj_basico')}, '0') AS k, {_tok('cnpj_ordem')} AS ordem, {_date8(_tok('data_abertura'))} AS data_abertura,
           {_code_zero(_tok('cnae_fiscal'))} AS cnae_fiscal, {_code_zero(_tok('cod_municipio'))} AS cod_municipio, {_tok('uf')} AS uf,
           situacao_cadastral, arquivo
    FROM estabelecimentos),
lh AS (
    SELECT * FROM b WHERE ordem = '0001'
    QUALIFY row_number() OVER (
        PARTITION BY k ORDER BY length(arquivo) DESC, arquivo DESC, data_abertura DESC NULLS LAST, cnae_fiscal DESC, cod_municipio DESC, uf DESC NULLS LAST) = 1),
n AS (SELECT k, count(DISTINCT ordem) AS todos, count(DISTINCT ordem) FILTER (situacao_cadastral = '02') AS ativos FROM b GROUP BY k),
p AS (
    SELECT lc.k AS cnpj_basico, razao_social, natureza_juridica, capital_social, data_abertura, cnae_fiscal, cod_municipio, uf,
           coalesce(todos, 0) AS estabelecimentos, coalesce(ativos, 0) AS ativos
    FROM lc LEFT JOIN lh ON lc.k = lh.k LEFT JOIN n ON lc.k = n.k)"""

COMPANY_PROFILES_SQL = f"WITH {_PROFILES} SELECT * FROM p"

INDUSTRY_CONCENTRATION_SQL = f"""
WITH {_PROFILES},
cn AS (SELECT DISTINCT {_code_null(_tok('codigo'))} AS cnae_fiscal, {_tok('descricao')} AS setor FROM cnaes),
x AS (
    SELECT setor, capital_social, capital_social / sum(capital_social) OVER (PARTITION BY setor) AS parcela
    FROM p JOIN cn USING (cnae_fiscal) WHERE capital_social > 0 AND setor IS NOT NULL)
SELECT setor, count(*), sum(capital_social), quantile_cont(CAST(capital_social AS DOUBLE), 0.5), max(parcela), sum(parcela * parcela) FROM x GROUP BY setor
"""

INDUSTRY_PAIRS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS i, cnae_fiscal, cnae_fiscal_secundaria FROM estabelecimentos),
l AS (
    SELECT i, cnae_fiscal AS c FROM r UNION ALL
    SELECT i, unnest(string_split({_tok('cnae_fiscal_secundaria')}, ',')) FROM r),
u AS (SELECT DISTINCT i, {_code_zero(_tok('c'))} AS c FROM l WHERE {_code_zero(_tok('c'))} <> 0),
one AS (SELECT c, count(*) AS n FROM u GROUP BY c),
two AS (SELECT a.c AS a, b.c AS b, count(*) AS n FROM u a JOIN u b ON a.i = b.i AND a.c < b.c GROUP BY ALL)
SELECT a, b, two.n, two.n * (SELECT count(DISTINCT i) FROM u) / (x.n * y.n) FROM two JOIN one x ON a = x.c JOIN one y ON b = y.c
"""

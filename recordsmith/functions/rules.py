"""Rule tables and declared schemas, kept as plain data.

Every table here is an ordered list: the order is part of the result, because each rule
sees the output of the rule before it.
"""

from __future__ import annotations

# Cell values that a CSV reader treats as missing (the pandas default NA tokens),
# matched exactly and case-sensitively against the whole cell.
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# The marker the applicant exports write for an unanswered field.
UNDEFINED_MARKER = "undefined"

# Placeholder labels for missing values. Country uses the lower-case spelling,
# every other label the title-case one.
NOT_INFORMED = "Não Informado"
NOT_INFORMED_COUNTRY = "Não informado"

# Repairs for UTF-8 text that was decoded as Latin-1 / CP1252, in application order.
# Each pair is (garbled substring, correct text); matching is literal and case-sensitive.
# The bare "Ã" rule comes sixth, so the three rules after it can never fire; that
# behaviour is kept on purpose. The ninth pattern ends in a soft hyphen (U+00AD).
MOJIBAKE_RULES = [
    ("Ã§", "ç"), ("Ã©", "é"), ("Ã¢", "â"), ("Ã³", "ó"), ("Ã£", "ã"), ("Ã", "í"),
    ("Ã¡", "á"), ("Ãª", "ê"), ("Ã­", "í"), ("íº", "ú"), ("ã³", "ó"), ("ã©", "é"),
    ("ã§", "ç"), ("ã£", "ã"), ("ã±", "ñ"), ("ã´", "ô"), ("ãš", "Ú"), ("ãœ", "ü"),
    ("íª", "ê"), ("í´", "ô"), ("í¡", "á"), ("íµ", "õ"),
]

# Course-name spelling fixes, in application order: (key, replacement). A key matches
# case-insensitively as a whole word; two keys end in a space that belongs to the key.
COURSE_TERMS = [
    ("adimnistração", "administração"),
    ("admiração", "administração"),
    ("admiistração", "administração"),
    ("admininstração", "administração"),
    ("adminisração ", "administração"),
    ("administracao", "administração"),
    ("administracso", "administração"),
    ("administrador", "administração"),
    ("administrativo", "administração"),
    ("adminitstração", "administração"),
    ("adminsitração", "administração"),
    ("adminstração", "administração"),
    ("admistração", "administração"),
    ("admnistração", "administração"),
    ("advocacia", "direito"),
    ("advogado", "direito"),
    ("analise", "análise"),
    ("desnvolvimento", "desenvolvimento"),
    ("analises", "análise"),
    ("analista", "análise"),
    ("arquitetura", "arquitetura e urbanismo"),
    ("assistente", "assistência"),
    ("bacharéu", "bacharel"),
    ("baichareu ", "bacharel"),
    ("biomédica", "biomedicina"),
    ("biomedico", "biomedicina"),
    ("c. contabeis", "ciências contábeis"),
    ("ciência contábeis", "ciências contábeis"),
    ("ciência contábil", "ciências contábeis"),
    ("ciências computação", "ciências da computação"),
    ("ciencias", "ciências"),
    ("ciências contábil", "ciências contábeis"),
    ("contabeis", "ciências contábeis"),
    ("contábeis", "ciências contábeis"),
    ("contabilidade", "ciências contábeis"),
    ("designer", "design"),
    ("dreito", "direito"),
    ("ed. fisica", "educação física"),
    ("fisica", "física"),
    ("eletronica", "eletrônica"),
    ("eletrotecnica", "eletrotécnica"),
    ("logistica", "logística"),
    ("enfenharia", "engenharia"),
    ("enfermeira", "enfermagem"),
    ("enfermeiro", "enfermagem"),
    ("eléctrica", "elétrica"),
    ("eletrica", "elétrica"),
    ("mec^nica", "mecânica"),
    ("mecanica", "mecânica"),
    ("quimica", "química"),
    ("telecom", "telecomunicações"),
    ("engenhariamecânica", "engenharia mecânica"),
    ("engenharias", "engenharia"),
    ("engenheira", "engenharia"),
    ("engenheiro", "engenharia"),
    ("engenheria", "engenharia"),
    ("engenhria", "engenharia"),
    ("enhenharia", "engenharia"),
    ("eonomia", "economia"),
    ("estatistica", "estatística"),
    ("farmacêutico", "farmácia"),
    ("farmacia", "farmácia"),
    ("fisioterapeuta", "fisioterapia"),
    ("gestao", "gestão"),
    ("financeiro", "financeira"),
    ("hopitalar", "hospitalar"),
    ("juridica", "jurídica"),
    ("negocios", "negócios"),
    ("industria", "indústria"),
    ("publica", "pública"),
    ("historia", "história"),
    ("pdicopedagogia", "pedagogia"),
    ("histório", "história"),
    ("informatica", "informática"),
    ("licenciatrua", "licenciatura"),
    ("maeketing", "marketing"),
    ("markting", "marketing"),
    ("matematica", "matemática"),
    ("musica", "música"),
    ("odonto", "odontologia"),
    ("paicologia", "psicologia"),
    ("pedagogiq", "pedagogia"),
    ("pedagogo", "pedagogia"),
    ("pegagogia", "pedagogia"),
    ("processa", "processamento"),
    ("processo", "processos"),
    ("psicóloga", "psicologia"),
    ("redes computador", "redes de computadores"),
    ("internacinais", "internacionais"),
    ("sistema", "sistemas"),
    ("sistemas da informação", "sistemas de informação"),
    ("informacao", "informação"),
    ("infirmacao", "informação"),
    ("químico", "química"),
    ("computador", "computadores"),
    ("turiemo", "turismo"),
    ("turismóloga", "turismo"),
    ("turismólogo", "turismo"),
]

# Course-name abbreviations, applied after COURSE_TERMS, in this order.
COURSE_ABBREVIATIONS = [
    ("adm", "administração"),
    ("adm.", "administração"),
    ("administ", "administração"),
    ("ads", "análise e desenvolvimento de sistemas"),
    ("cce", "ciências contábeis e econômicas"),
    ("ed", "educação"),
    ("tic", "tecnologia da informação e comunicação"),
    ("biom", "biomedicina"),
    ("des", "design"),
    ("eng", "engenharia"),
    ("fisiot", "fisioterapia"),
    ("mat", "matemática"),
    ("rede", "redes"),
    ("mkt", "marketing"),
    ("rh", "recursos humanos"),
    ("ti", "tecnologia da informação"),
]

# Country spellings folded to the canonical lower-case name before sentence case.
COUNTRY_ALIASES = [("brazil", "brasil"), ("brasilien", "brasil")]

# Employment answers kept by the employment-flag cleaner (after trim and lower case).
EMPLOYMENT_ANSWERS = ["sim", "nao"]

# The applicant export headers (lower-case ASCII snake case), in export order, paired with
# the warehouse column each becomes.
APPLICANT_COLUMNS = [
    ("data_de_nascimento", "dataNascimento"),
    ("pcd", "pcd"),
    ("cid", "cid"),
    ("deficiencia", "deficiencia"),
    ("laudo", "laudo"),
    ("genero", "genero"),
    ("esta_empregado", "estaEmpregado"),
    ("orientacao_sexual", "orientacaoSexual"),
    ("pronome", "pronome"),
    ("identidade_de_genero", "identidadeGenero"),
    ("estado_civil", "estadoCivil"),
    ("etnia", "etnia"),
    ("orgao_expedidor", "orgaoExpedidor"),
    ("data_da_expedicao", "dataExpedicao"),
    ("nome_da_mae", "nomeMae"),
    ("cep", "cep"),
    ("uf", "uf"),
    ("cidade", "cidade"),
    ("bairro", "bairro"),
    ("logradouro", "logradouro"),
    ("numero", "numero"),
    ("pais", "pais"),
    ("ong", "ong"),
    ("escolaridade", "escolaridade"),
    ("area_de_formacao", "areaFormacao"),
    ("curso_de_formacao", "cursoFormacao"),
    ("conhecimento_em_ingles", "conhecimentoIngles"),
    ("pergunta_especifica", "perguntaEspecifica"),
    ("data_da_inscricao", "dataInscricao"),
    ("etapa", "etapa"),
    ("media_teste_logico", "mediaTesteLogico"),
    ("resultado_teste_logico", "resultadoTesteLogico"),
    ("media_teste_tecnico", "mediaTesteTecnico"),
    ("resultado_teste_tecnico", "resultadoTesteTecnico"),
    ("resultado_do_video", "resultadoVideo"),
    ("nota_da_dinamica", "notaDinamica"),
    ("status_da_inscricao", "statusInscricao"),
    ("status_do_contrato", "statusContrato"),
    ("data_assinatura_distrato", "dataAssinaturaDistrato"),
    ("colaborador_parceira", "colaboradorParceira"),
    ("chapa_parceira", "chapaParceira"),
    ("lideranca_parceira", "liderancaParceira"),
    ("email_responsavel_parceira", "emailResponsavelParceira"),
    ("nome2", "nome2"),
    ("cpf2", "cpf2"),
    ("email2", "email2"),
]
APPLICANT_HEADERS = [header for header, _ in APPLICANT_COLUMNS]
APPLICANT_RENAMES = dict(APPLICANT_COLUMNS)

# Typed columns of the application table (everything else is STRING).
APPLICANT_DATE_COLUMNS = ["data_de_nascimento", "data_da_expedicao", "data_da_inscricao"]
APPLICANT_DOUBLE_COLUMNS = ["media_teste_logico", "media_teste_tecnico", "nota_da_dinamica"]
APPLICANT_BOOLEAN_COLUMNS = ["laudo", "colaborador_parceira"]
APPLICANT_TITLE_CASE_COLUMNS = [
    "cidade", "bairro", "logradouro", "status_da_inscricao", "chapa_parceira",
    "lideranca_parceira", "nome2",
]

# Declared warehouse schemas of the four document collections, in load order.
BOOTCAMP_SCHEMA = (
    "IdBootcamp STRING, bootcampNome STRING, bootcampTipo STRING, parceiroAssociado STRING"
)
STUDENT_SCHEMA = (
    "IdEstudante STRING, IdFormacao STRING, IdNotas STRING, IdBootcamp STRING, nome STRING, "
    "nacionalidade STRING, foto STRING, statusEmpregabilidade STRING, statusNoBootcamp STRING, "
    "cidade STRING, escolaridade STRING, cep STRING, deficiencia STRING, nivelIngles STRING, "
    "rua STRING, filhos BIGINT, cpf STRING, complemento STRING, observacoes STRING, "
    "genero STRING, estadoCivil STRING, objetivos STRING, nomeSocial STRING, "
    "disponibilidadedeMudanca STRING, telefone STRING, uf STRING, tipoDeficiencia STRING, "
    "bairro STRING, etnia STRING, dataNascimento TIMESTAMP, idiomas STRING, "
    "experienciaProfissional STRING, email STRING, cid STRING, arquivoCid STRING"
)
GRADE_SCHEMA = (
    "IdNotas STRING, nota DOUBLE, dataInscricao TIMESTAMP, observacoes STRING, "
    "disciplina STRING, criteriosAvaliacao STRING, estudanteNome STRING, "
    "professorNome STRING, mediaGeral STRING, mediaFinal STRING"
)
EDUCATION_SCHEMA = (
    "IdFormacao STRING, status STRING, curso STRING, instituicao STRING, "
    "dataInicio TIMESTAMP, dataTermino TIMESTAMP, areaFormacao STRING"
)
EDUCATION_RELATIONAL_SCHEMA = (
    "IdFormacao STRING, status STRING, curso STRING, instituicao STRING, "
    "dataInicio DATE, dataTermino DATE, areaFormacao STRING"
)
EDUCATION_LABELS = ["status", "curso", "instituicao", "areaFormacao"]


def field_names(ddl: str) -> list[str]:
    """Column names of a `name TYPE, ...` schema string, in order."""
    return [part.strip().split(" ", 1)[0] for part in ddl.split(",")]


def field_types(ddl: str) -> dict[str, str]:
    """Column name -> upper-case type name of a `name TYPE, ...` schema string."""
    pairs = (part.strip().split(" ", 1) for part in ddl.split(","))
    return {name: kind.strip().upper() for name, kind in pairs}

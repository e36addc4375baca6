"""Endpoints, primary keys, foreign keys and members of the public fund-transfer dataset.

Programmes list beneficiaries. Recipients submit action plans with goals, actions, a status history and management
reports, which are then reviewed.
"""

from dataclasses import replace

from cadinho.lineage import Lineage, ParentLink, RootFilter

# Load timestamp column, present in every table of every tier.
AUDIT_COLUMN = "data_atualizacao"

# Primary key of each API endpoint, or None if it has none.
PRIMARY_KEYS = {
    "plano_acao": "id_plano_acao",
    "plano_acao_analise": "id_analise_plano_acao",
    "plano_acao_analise_responsavel": None,
    "plano_acao_dado_bancario": "id_dado_bancario",
    "plano_acao_destinacao_recursos": "id_destinacao_recursos",
    "plano_acao_historico": "id_historico",
    "plano_acao_meta": "id_meta_plano_acao",
    "plano_acao_meta_acao": "id_acao",
    "programa": "id_programa",
    "programa_beneficiario": "id_beneficiario_programa",
    "programa_gestao_agil": "id_programa_gestao_agil",
    "relatorio_gestao": "id_relatorio_gestao",
    "relatorio_gestao_acoes": "id_acao_relatorio",
    "relatorio_gestao_analise": "id_relatorio_gestao_analise",
    "relatorio_gestao_analise_responsavel": None,
    "termo_adesao": "id_termo_adesao",
}
ENDPOINTS = tuple(PRIMARY_KEYS)

# Default member tax IDs used to filter Gold, and the state the members are located in.
MEMBER_TAX_IDS = (
    "27409138900198",
    "04718203900161",
    "09350617900102",
    "01862954900169",
)
MEMBER_STATE = "PE"

RECIPIENT_COLUMN = "cnpj_ente_recebedor_plano_acao"
PAYER_COLUMN = "cnpj_ente_repassador"
BENEFICIARY_COLUMN = "cnpj_beneficiario_programa"

LINEAGE = Lineage(
    roots=(
        RootFilter("plano_acao", RECIPIENT_COLUMN),
        RootFilter("programa_beneficiario", BENEFICIARY_COLUMN),
    ),
    links=(
        ParentLink(
            "plano_acao_analise", "id_plano_acao", "plano_acao", "id_plano_acao"
        ),
        ParentLink(
            "plano_acao_analise_responsavel",
            "plano_acao_analise_fk",
            "plano_acao_analise",
            "id_analise_plano_acao",
        ),
        ParentLink(
            "plano_acao_dado_bancario", "id_plano_acao", "plano_acao", "id_plano_acao"
        ),
        ParentLink(
            "plano_acao_destinacao_recursos",
            "id_plano_acao",
            "plano_acao",
            "id_plano_acao",
        ),
        ParentLink(
            "plano_acao_historico", "id_plano_acao", "plano_acao", "id_plano_acao"
        ),
        ParentLink("plano_acao_meta", "id_plano_acao", "plano_acao", "id_plano_acao"),
        ParentLink(
            "plano_acao_meta_acao",
            "id_meta_plano_acao",
            "plano_acao_meta",
            "id_meta_plano_acao",
        ),
        ParentLink("programa", "id_programa", "programa_beneficiario", "id_programa"),
        ParentLink(
            "programa_gestao_agil",
            "id_programa",
            "programa_beneficiario",
            "id_programa",
        ),
        ParentLink("relatorio_gestao", "id_plano_acao", "plano_acao", "id_plano_acao"),
        ParentLink(
            "relatorio_gestao_acoes",
            "id_relatorio_gestao",
            "relatorio_gestao",
            "id_relatorio_gestao",
        ),
        ParentLink(
            "relatorio_gestao_analise",
            "id_relatorio_gestao",
            "relatorio_gestao",
            "id_relatorio_gestao",
        ),
        ParentLink(
            "relatorio_gestao_analise_responsavel",
            "relatorio_gestao_analise_fk",
            "relatorio_gestao_analise",
            "id_relatorio_gestao_analise",
        ),
        ParentLink("termo_adesao", "id_plano_acao", "plano_acao", "id_plano_acao"),
    ),
)

# For inferred schemas: a single malformed value leaves an ID column as a string, but it must still join as an integer.
SERVICE_LINEAGE = replace(LINEAGE, integer_keys=True)

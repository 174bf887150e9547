"""Column contracts of the trusted layer.

Each contract is the ordered list of (published header, trusted name) pairs of
one landed table. The published headers keep the publisher's accents and
spelling exactly (including the misspelt ``FlagTransporteViaInterioir``); the
trusted names cannot be derived from them by a rule, so they are listed here
verbatim. Order is the trusted column order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Contract:
    """Ordered mapping from published header to trusted column name."""

    table: str
    columns: tuple[tuple[str, str], ...]

    @property
    def headers(self) -> list[str]:
        return [h for h, _ in self.columns]

    @property
    def names(self) -> list[str]:
        return [n for _, n in self.columns]

    def schema(self) -> T.StructType:
        """All-string, nullable schema of the trusted table."""
        return T.StructType([T.StructField(n, T.StringType(), True) for n in self.names])


# Published header -> trusted name, per landed table, in trusted column order.
ATRACACAO = Contract("Atracacao", (
    ("IDAtracacao", "id_atracacao"),
    ("CDTUP", "cdtup"),
    ("IDBerco", "id_berco"),
    ("Berço", "berco"),
    ("Porto Atracação", "porto_atracacao"),
    ("Coordenadas", "coordenadas"),
    ("Apelido Instalação Portuária", "apelido_instalacao_portuaria"),
    ("Complexo Portuário", "complexo_portuario"),
    ("Tipo da Autoridade Portuária", "tipo_da_autoridade_portuaria"),
    ("Data Atracação", "data_atracacao"),
    ("Data Chegada", "data_chegada"),
    ("Data Desatracação", "data_desatracacao"),
    ("Data Início Operação", "data_inicio_operacao"),
    ("Data Término Operação", "data_termino_operacao"),
    ("Ano", "ano"),
    ("Mes", "mes"),
    ("Tipo de Operação", "tipo_de_operacao"),
    ("Tipo de Navegação da Atracação", "tipo_de_navegacao_da_atracacao"),
    ("Nacionalidade do Armador", "nacionalidade_do_armador"),
    ("FlagMCOperacaoAtracacao", "flag_mc_operacao_atracacao"),
    ("Terminal", "terminal"),
    ("Município", "municipio"),
    ("UF", "uf"),
    ("SGUF", "sguf"),
    ("Região Geográfica", "regiao_geografica"),
    ("Região Hidrográfica", "regiao_hidrografica"),
    ("Instalação Portuária em Rio", "instalacao_portuaria_em_rio"),
    ("Nº da Capitania", "numero_da_capitania"),
    ("Nº do IMO", "numero_do_imo"),
))

CARGA = Contract("Carga", (
    ("IDCarga", "id_carga"),
    ("IDAtracacao", "id_atracacao"),
    ("Origem", "origem"),
    ("Destino", "destino"),
    ("CDMercadoria", "cd_mercadoria"),
    ("Tipo Operação da Carga", "tipo_operacao_da_carga"),
    ("Carga Geral Acondicionamento", "carga_geral_acondicionamento"),
    ("ConteinerEstado", "conteiner_estado"),
    ("Tipo Navegação", "tipo_navegacao"),
    ("FlagAutorizacao", "flag_autorizacao"),
    ("FlagCabotagem", "flag_cabotagem"),
    ("FlagCabotagemMovimentacao", "flag_cabotagem_movimentacao"),
    ("FlagConteinerTamanho", "flag_conteiner_tamanho"),
    ("FlagLongoCurso", "flag_longo_curso"),
    ("FlagMCOperacaoCarga", "flag_mc_operacao_carga"),
    ("FlagOffshore", "flag_offshore"),
    ("FlagTransporteViaInterioir", "flag_transporte_via_interior"),
    ("Percurso Transporte em vias Interiores", "percurso_transporte_em_vias_interiores"),
    ("Percurso Transporte Interiores", "percurso_transporte_interiores"),
    ("STNaturezaCarga", "st_natureza_carga"),
    ("STSH2", "stsh2"),
    ("STSH4", "stsh4"),
    ("Natureza da Carga", "natureza_da_carga"),
    ("Sentido", "sentido"),
    ("TEU", "teu"),
    ("QTCarga", "qt_carga"),
    ("VLPesoCargaBruta", "vl_peso_carga_bruta"),
))

CARGA_CONTEINERIZADA = Contract("Carga_Conteinerizada", (
    ("IDCarga", "id_carga"),
    ("VLPesoCargaConteinerizada", "vl_peso_carga_conteinerizada"),
    ("CDMercadoriaConteinerizada", "cd_mercadoria_conteinerizada"),
))

CARGA_HIDROVIA = Contract("Carga_Hidrovia", (
    ("IDCarga", "id_carga"),
    ("Hidrovia", "hidrovia"),
    ("ValorMovimentado", "valor_movimentado"),
))

CARGA_REGIAO = Contract("Carga_Regiao", (
    ("IDCarga", "id_carga"),
    ("Região Hidrográfica", "regiao_hidrografica"),
    ("ValorMovimentado", "valor_movimentado"),
))

CARGA_RIO = Contract("Carga_Rio", (
    ("IDCarga", "id_carga"),
    ("Rio", "rio"),
    ("ValorMovimentado", "valor_movimentado"),
))

TAXA_OCUPACAO = Contract("TaxaOcupacao", (
    ("IDBerco", "id_berco"),
    ("DiaTaxaOcupacao", "dia_taxa_ocupacao"),
    ("MêsTaxaOcupacao", "mes_taxa_ocupacao"),
    ("AnoTaxaOcupacao", "ano_taxa_ocupacao"),
    ("TempoEmMinutosdias", "tempo_em_minutos_dias"),
))

TAXA_OCUPACAO_COM_CARGA = Contract("TaxaOcupacaoComCarga", (
    ("IDBerco", "id_berco"),
    ("DiaTaxaOcupacao", "dia_taxa_ocupacao"),
    ("MêsTaxaOcupacao", "mes_taxa_ocupacao"),
    ("AnoTaxaOcupacao", "ano_taxa_ocupacao"),
    ("TempoEmMinutosdiasFlagCarga", "tempo_em_minutos_dias_flag_carga"),
))

TAXA_OCUPACAO_TO_ATRACACAO = Contract("TaxaOcupacaoTOAtracacao", (
    ("IDBerco", "id_berco"),
    ("DSTipoOperacaoAtracacaoTaxaOcupacao", "dstipo_operacao_atracacao_taxa_ocupacao"),
    ("DiaTaxaOcupacao", "dia_taxa_ocupacao"),
    ("MêsTaxaOcupacao", "mes_taxa_ocupacao"),
    ("AnoTaxaOcupacao", "ano_taxa_ocupacao"),
    ("TempoEmMinutosdiasTOAtracacao", "tempo_em_minutos_dias_to_atracacao"),
))

TEMPOS_ATRACACAO = Contract("TemposAtracacao", (
    ("IDAtracacao", "id_atracacao"),
    ("TEsperaAtracacao", "tespera_atracacao"),
    ("TEsperaInicioOp", "tespera_inicio_op"),
    ("TOperacao", "toperacao"),
    ("TEsperaDesatracacao", "tespera_desatracacao"),
    ("TAtracado", "tatracado"),
    ("TEstadia", "testadia"),
))

TEMPOS_ATRACACAO_PARALISACAO = Contract("TemposAtracacaoParalisacao", (
    ("IDTemposDescontos", "id_tempos_descontos"),
    ("IDAtracacao", "id_atracacao"),
    ("DescricaoTempoDesconto", "descricao_tempo_desconto"),
    ("DTInicio", "dtinicio"),
    ("DTTermino", "dttermino"),
))

# Landed table name -> contract. The publisher spells the per-operation
# occupancy member two ways; both spellings share one contract but stay two
# separate trusted tables.
CONTRACTS: dict[str, Contract] = {
    "Atracacao": ATRACACAO,
    "Carga": CARGA,
    "Carga_Conteinerizada": CARGA_CONTEINERIZADA,
    "Carga_Hidrovia": CARGA_HIDROVIA,
    "Carga_Regiao": CARGA_REGIAO,
    "Carga_Rio": CARGA_RIO,
    "TaxaOcupacao": TAXA_OCUPACAO,
    "TaxaOcupacaoComCarga": TAXA_OCUPACAO_COM_CARGA,
    "TaxaOcupacaoTOAtracacao": TAXA_OCUPACAO_TO_ATRACACAO,
    "TaxaOcupacaoTOAatracacao": TAXA_OCUPACAO_TO_ATRACACAO,
    "TemposAtracacao": TEMPOS_ATRACACAO,
    "TemposAtracacaoParalisacao": TEMPOS_ATRACACAO_PARALISACAO,
}

# Trusted table files of this library's own table folders, by landed name.
TABLE_FILES: dict[str, str] = {
    "Atracacao": "berthings",
    "TemposAtracacao": "berthing_times",
    "Carga": "cargo_moves",
    "Carga_Conteinerizada": "container_lines",
    "Carga_Hidrovia": "cargo_waterways",
    "Carga_Regiao": "cargo_regions",
    "Carga_Rio": "cargo_rivers",
    "TaxaOcupacao": "berth_occupancy",
    "TaxaOcupacaoComCarga": "berth_occupancy_cargo",
    "TaxaOcupacaoTOAtracacao": "berth_occupancy_operation",
    "TemposAtracacaoParalisacao": "berthing_stoppages",
}


def contract_for(table: str) -> Contract:
    """The contract of a landed table; unknown tables are an error."""
    try:
        return CONTRACTS[table]
    except KeyError:
        raise KeyError(f"no column contract for landed table {table!r}") from None

"""Generate synthetic, deliberately corrupted input tables for tests.

Names and IDs are drawn from small sets and any attribute may be missing, so duplicates, dangling references,
cycles and nulls occur in far more combinations than in real exports.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.documents import BASE_TIMESTAMP, element

STEPS = ["s", "S", "joiner1", "t", " t", "01", "Ω", "😀", ""]
FIELDS = ["a", "b", "A", "é_1", "x->y", "[k], l", ""]
TABLES = ["orders", "ORDERS", "stock", "Käufe", *(f"t{number}" for number in range(40))]
SIZES = [
    "1",
    "10",
    "10",
    "007",
    "-3",
    "+4",
    " 5",
    "",
    "2.5",
    "ten",
    "99999999999999999999",
]
EXPRESSIONS = [
    "a",
    "b + a",
    "f(a, 'b''g(A)')",
    "F (g\r\n(é_1))",
    "ab'a",
    "f 'x' (A)",
    ' "q",\\\r',
    "a=b=A",
    "=",
    "",
    "\n",
]
ENCODED_EXPRESSIONS = [
    "a",
    "b+%2B+a",
    "f%28a%2C%27b%27%29",
    "g+%28%C3%A9_1%29",
    "h(a)%",
    "h(%FF+A)",
    "a+%3D+b",
    "a+",
    "%-1+b",
    "",
]
TYPES_A = [
    *["Source Qualifier", "Router", "Joiner", "Union", "Expression"] * 2,
    *[
        "XML Source Qualifier",
        "Sequence",
        "Filter",
        "Aggregator",
        "Sorter",
        "Lookup Procedure",
        "C Procedure",
        "",
    ],
]
PORT_TYPES = [
    "INPUT",
    "OUTPUT",
    "INPUT/OUTPUT",
    "INPUT/OUTPUT/MASTER",
    "/MASTER",
    "LOCAL VARIABLE",
]
SETTINGS = [
    "Source Filter",
    "Filter Condition",
    "Join Condition",
    "Join Type",
    "Tracing Level",
]
GROUPS = ["INPUT", "OUTPUT", "g1", ""]
FAMILIES = {
    "expression:ExpressionTx": (
        "expressionInterface",
        "expressionFields",
        "Expression",
    ),
    "filter:FilterTx": ("filterInterface", "filterFields", "Filter"),
    "aggregator:AggregatorTx": (
        "aggregatorInterface",
        "aggregatorFields",
        "Aggregator",
    ),
    "lookup:LookupTx": ("lookupInterface", "lookupFields", "Lookup"),
    "updatestrategy:UpdateStrategyTx": (
        "updateStrategyInterface",
        "updateStrategyFields",
        "UpdateStrategy",
    ),
    "joiner:JoinerTx": ("joinerInterfaces", "joinerFields", "Joiner"),
    "router:RouterTx": ("routerInterfaces", "routerFields", "Router"),
    "uniontx:UnionTx": ("unionInterfaces", "unionFields", "Union"),
    "sqltx:SqlTx": ("sqlInterfaces", "sqlFields", "Sql"),
    "javatx:JavaTx": ("javaInterfaces", "javaFields", "Java"),
    "sorter:SorterTx": ("sorterDataInterface", "sorterFields", "Sorter"),
    "sequence:SequenceTx": ("sequenceGenInterfaces", "sequenceGenFields", "Sequence"),
}
TYPES_B = [
    *FAMILIES,
    *["source:SourceTx", "target:TargetTx"] * 4,
    "SourceTx",
    "TargetTx",
    ":",
]
FIELD_IDS = ["f1", "f2", "f3", ""]
PORT_IDS = ["T1", "01", "1", *(f"p{number}" for number in range(9))]
INSTANCE_IDS = ["i1", "i2", "i3", "i4", "i5", "i6", ""]
FLAGS = ["true", "true", "false", "TRUE"]
CONNECTIONS = ["dwh", "DWH", "crm", ""]
DATABASES = ["c:p:DB", "DB", ""]
XML_NOISE = ["\r\n ", '<!-- <MAPPING NAME="old"/> -->', "<note><GROUP/>text</note>"]


class DirtyDataGenerator(random.Random):
    """Seeded random generator for dirty input tables."""

    def tables(self, num_files=70):
        requests = [
            {
                "request_id": request_id,
                "dialect": self.pick(["A", "A", "B", "B", "a", ""]),
                "export_id": self.pick(
                    [3, self.randrange(num_files + 9), self.randrange(num_files + 9)]
                ),
                "bundle_name": self.pick(
                    ["wave", "wave", ' w,"1"\n', "..", "\t", "a/b", "  ", ""]
                ),
                "requested_at": self.time(),
            }
            for request_id in range(num_files)
        ]
        workflow_ids = [1, 1, 1, *range(1, 15)]
        return {
            "exports_a": [
                row | {"workflow_id": self.pick(workflow_ids)}
                for row in self.deliveries(self.export_a, num_files)
            ],
            "exports_b": self.deliveries(self.export_b, num_files),
            "workflow_exports": self.deliveries(self.workflow, 12),
            "run_requests": requests + self.sample(requests, num_files // 5),
        }

    def pick(self, choices):
        return None if self.random() < 0.08 else self.choice(choices)

    def node(self, path, *children, **choices):
        """Build an XML element with attributes drawn from ``choices``, shuffled children and optional noise."""
        noise = self.choice([[], [], [], *([text] for text in XML_NOISE)])
        all_children = [*children, *noise]
        self.shuffle(all_children)
        return element(
            path,
            *all_children,
            **{name: self.pick(values) for name, values in choices.items()},
        )

    def some(self, max_count, factory):
        return [factory() for _ in range(self.randint(0, max_count))]

    def nodes(self, max_count, path, **choices):
        return self.some(max_count, lambda: self.node(path, **choices))

    def time(self):
        day = BASE_TIMESTAMP + timedelta(days=self.choice([0, 1, 30, 31, 91]))
        return day + timedelta(microseconds=self.choice([-1, 0, 0, 1, 1_999_999]))

    def deliveries(self, factory, count):
        rows, xml = [], factory()
        for _ in range(count):
            xml = self.choice(
                [
                    xml,
                    xml.replace('"10"', '"11"', 1),
                    factory(),
                    factory(),
                    factory(),
                    factory(),
                ]
            )
            badly_escaped = xml.replace('="', '="& ', 1)
            invalid_payloads = [
                None,
                " \r\n",
                xml[:-9],
                xml + "x",
                xml + xml,
                badly_escaped,
                "<html/>",
                "locked",
            ]
            rows.append(
                {
                    "repository": self.pick(["north", "north", "south"]),
                    "file_path": f"{self.choice([0, self.randrange(count), self.randrange(count)])}.xml",
                    "exported_at": self.pick([self.time()]),
                    "received_at": self.time(),
                    "xml": (
                        self.choice(
                            [*invalid_payloads, self.export_a(), self.export_b()]
                        )
                        if self.random() < 0.2
                        else xml
                    ),
                }
            )
        return rows

    def workflow(self):
        def make_extension():
            connection = self.nodes(
                1,
                "CONNECTIONREFERENCE",
                CONNECTIONNAME=CONNECTIONS,
                CONNECTIONSUBTYPE=["DB", ""],
            )
            return self.node(
                "SESSIONEXTENSION",
                *connection,
                SINSTANCENAME=STEPS,
                TYPE=["READER", "WRITER"],
            )

        def make_sessions():
            return self.some(
                5,
                lambda: self.node(
                    "SESSION", *self.some(12, make_extension), MAPPINGNAME=STEPS
                ),
            )

        return element(
            "POWERMART/REPOSITORY/FOLDER",
            *make_sessions(),
            self.node("WORKFLOW", *make_sessions()),
        )

    def transformation_a(self, name, transformation_type):
        ports = self.nodes(
            7,
            "TRANSFORMFIELD",
            NAME=FIELDS,
            DATATYPE=["string", "string", "String"],
            PRECISION=SIZES,
            SCALE=SIZES,
            PORTTYPE=PORT_TYPES,
            EXPRESSION=EXPRESSIONS,
            EXPRESSIONTYPE=["GROUPBY", "GENERAL"],
            SORTDIRECTION=["ASCENDING", "DESCENDING"],
            GROUP=self.choice([GROUPS, GROUPS, [None]]),
            REF_FIELD=FIELDS,
        )
        groups = self.nodes(2, "GROUP", NAME=GROUPS, EXPRESSION=[None, *EXPRESSIONS])
        settings = self.nodes(5, "TABLEATTRIBUTE", NAME=SETTINGS, VALUE=EXPRESSIONS)
        if transformation_type == "Lookup Procedure":
            settings += self.nodes(
                2, "TABLEATTRIBUTE", NAME=["Lookup table name"], VALUE=TABLES
            )
        return self.node(
            "TRANSFORMATION",
            *ports,
            *groups,
            *settings,
            NAME=[name],
            TYPE=[transformation_type],
        )

    def mapping_a(self):
        steps = self.some(9, lambda: (self.choice(STEPS), self.choice(TYPES_A)))
        endpoints = [
            *steps,
            (self.choice(STEPS), "Source Definition"),
            (self.choice(STEPS), "Target Definition"),
        ]

        def make_connector():
            (source, source_type), (target, target_type) = self.choice(
                endpoints
            ), self.choice(endpoints)
            return self.node(
                "CONNECTOR",
                FROMINSTANCE=[source],
                FROMINSTANCETYPE=[source_type],
                FROMFIELD=FIELDS,
                TOINSTANCE=[target],
                TOINSTANCETYPE=[target_type],
                TOFIELD=FIELDS,
            )

        def make_instance():
            return self.node(
                "INSTANCE",
                *self.nodes(1, "ASSOCIATED_SOURCE_INSTANCE", NAME=STEPS),
                *self.nodes(1, "TABLEATTRIBUTE", NAME=SETTINGS),
                NAME=STEPS,
                TYPE=["SOURCE", "TARGET", "TRANSFORMATION"],
                TRANSFORMATION_NAME=self.choice([TABLES[:4], TABLES]),
                REUSABLE=["YES", "NO", "yes"],
            )

        transformations = [self.transformation_a(*step) for step in steps]
        return self.node(
            "MAPPING",
            *transformations,
            *self.some(10, make_instance),
            *self.some(24, make_connector),
            NAME=STEPS,
        )

    def export_a(self):
        def make_definition(tag, names):
            columns = self.nodes(
                4,
                f"{tag}FIELD",
                NAME=FIELDS,
                DATATYPE=["int", ""],
                PRECISION=SIZES,
                SCALE=["0"],
            )
            return self.node(
                tag,
                *columns,
                NAME=names,
                BUSINESSNAME=["", "Sales"],
                DATABASETYPE=["DB"],
            )

        def make_folder():
            return self.node(
                "FOLDER",
                *self.some(2, lambda: make_definition("SOURCE", TABLES)),
                *self.some(4, lambda: make_definition("TARGET", TABLES[:4])),
                *self.some(
                    3,
                    lambda: self.transformation_a(
                        self.choice(TABLES[:4]), self.choice(TYPES_A)
                    ),
                ),
                *self.some(3, self.mapping_a),
                NAME=["dev", "prod"],
            )

        return element("POWERMART/REPOSITORY", *self.some(3, make_folder))

    def features(self):
        columns = self.nodes(
            4,
            "StructuralFeature",
            **{"imx:id": FIELD_IDS},
            name=FIELDS,
            precision=["1"],
            scale=SIZES,
        )
        return self.node("ownedCapabilityTypes/ComplexType/features", *columns)

    def interfaces_b(self, interfaces_tag, fields_tag, family):
        def make_interface():
            fields = self.nodes(
                4,
                f"{family}Field",
                **{"imx:id": FIELD_IDS},
                name=FIELDS,
                type=["t%2Fdate%2Ftime", "text", "%2F"],
                precision=SIZES,
                input=FLAGS,
                output=FLAGS,
                expression=ENCODED_EXPRESSIONS,
            )
            names = ["Output", "Input", ""]
            fields_element = self.node(fields_tag, *fields)
            return self.node(
                f"{family}DataInterface",
                fields_element,
                name=names,
                dataCondition=[None, *ENCODED_EXPRESSIONS],
            )

        return self.node(interfaces_tag, *self.some(3, make_interface))

    def transformation_b(self):
        transformation_type = self.choice(TYPES_B)
        families = {
            FAMILIES.get(transformation_type),
            *self.some(1, lambda: self.choice(list(FAMILIES.values()))),
        } - {None}
        config = self.nodes(
            1,
            "defaultConfigs/DSORuntimeConfig",
            connectInfo=DATABASES,
            connectionName=CONNECTIONS,
        )
        ids = {"tableDefinition": [None, "d1"], "tableDefinitions": [None, "d2", ""]}
        table = self.node(
            "anonymousDso",
            *config,
            self.features(),
            name=TABLES,
            sqlQuery=EXPRESSIONS,
            filterCondition=ENCODED_EXPRESSIONS,
            **ids,
        )
        text_attributes = "joinType multipleMatchHandling returnPort sqlQuery scope importPackagesSnippet helperCodeSnippet"
        return self.node(
            "AbstractTransformation",
            *(self.interfaces_b(*family) for family in sorted(families)),
            *self.some(1, lambda: table),
            self.node(
                "sortKeys/fieldRefs",
                *self.nodes(
                    3, "SortKeyFieldRef/fieldRef", transformationField=FIELD_IDS
                ),
            ),
            self.node(
                "groupByFields/fields",
                *self.nodes(2, "TransformationFieldRef", transformationField=FIELD_IDS),
            ),
            **{"xsi:type": [transformation_type]},
            **dict.fromkeys(
                [
                    *text_attributes.split(),
                    "onInputRowMethodSnippet",
                    "onEndOfDataMethodSnippet",
                ],
                EXPRESSIONS,
            ),
            **dict.fromkeys(
                ["active", "isContinueOnErrorSelected", "updateDynamicCacheCondition"],
                FLAGS,
            ),
            **dict.fromkeys(["filterCondition", "joinCondition"], ENCODED_EXPRESSIONS),
            name=STEPS,
            dso=["d1", "d2", "d3"],
            maxOutRowCount=SIZES,
        )

    def instance_b(self):
        def make_port(tag, ref_attribute, *children):
            to_ports = [" ".join(self.some(3, lambda: self.choice([*PORT_IDS, ""])))]
            ids = {"imx:id": PORT_IDS, ref_attribute: FIELD_IDS}
            return self.node(tag, *children, **ids, fromPort=PORT_IDS, toPorts=to_ports)

        def make_nested_ports():
            return self.node(
                "children",
                *self.some(2, lambda: make_port("NestedPort", "structuralFeature")),
            )

        def make_field_port():
            nested_ports = self.some(1, make_nested_ports)
            return make_port(
                "TransformationFieldPort", "transformationField", *nested_ports
            )

        links = self.node(
            "fromOutlineLinks", *self.nodes(3, "OutlineLink", toInstance=INSTANCE_IDS)
        )
        ports = self.node("ports", *self.some(4, make_field_port))
        return self.node(
            "Instance", links, ports, **{"imx:id": INSTANCE_IDS}, name=STEPS
        )

    def export_b(self):
        def make_transformations(probability):
            should_include = self.random() < probability
            return (
                [self.node("transformations", *self.some(12, self.transformation_b))]
                if should_include
                else []
            )

        def make_mapping():
            instances = self.node("instances", *self.some(9, self.instance_b))
            names = [*STEPS, "a name of twenty-five 😀😀😀"]
            return self.node(
                "mapping:Mapping", *make_transformations(0.7), instances, name=names
            )

        def make_flat_file():
            return self.node(
                "datasource:FlatByteDataSource",
                self.node(
                    "defaultGenerator", self.features(), **{"imx:id": ["d1", "d2"]}
                ),
                *self.nodes(
                    1,
                    "defaultReaderConfig",
                    sourceFileName=["in.csv"],
                    **{"sourceFileDirectory.": ["/in"]},
                ),
                *self.nodes(
                    1,
                    "defaultWriterConfig",
                    targetFileName=["o", ""],
                    **{"targetFileDirectory.": ["/out"]},
                ),
                name=TABLES,
            )

        children = [
            *self.some(4, make_mapping),
            *make_transformations(0.5),
            *self.some(3, make_flat_file),
        ]
        return self.node("imx:IMX", *children, **{"xmlns:imx": ["urn:x"]})

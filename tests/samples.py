"""Handwritten XML samples of one small dataflow in both dialects."""

# Synthetic test data: Orders.NET is taxed, routed and written to Sales.TOTAL, along with a generated surrogate key.
DIALECT_A_XML = """<POWERMART><REPOSITORY><FOLDER NAME="f"><MAPPING NAME="m">
  <TRANSFORMATION NAME="read" TYPE="Source Qualifier"><TRANSFORMFIELD NAME="NET"/></TRANSFORMATION>
  <TRANSFORMATION NAME="tax" TYPE="Expression">
    <TRANSFORMFIELD NAME="NET"/><TRANSFORMFIELD NAME="GROSS" EXPRESSION="NET * 1.2"/>
  </TRANSFORMATION>
  <TRANSFORMATION NAME="route" TYPE="Router">
    <TRANSFORMFIELD NAME="SUM" GROUP="INPUT"/><TRANSFORMFIELD NAME="SUM1" GROUP="BIG" REF_FIELD="SUM"/>
  </TRANSFORMATION>
  <TRANSFORMATION NAME="keys" TYPE="Sequence"/>
  <INSTANCE NAME="src" TYPE="SOURCE" TRANSFORMATION_NAME="Orders"/>
  <INSTANCE NAME="read"/><INSTANCE NAME="tax"/><INSTANCE NAME="route"/><INSTANCE NAME="keys"/>
  <INSTANCE NAME="write" TYPE="TARGET" TRANSFORMATION_NAME="Sales"/>
  <CONNECTOR FROMINSTANCE="src" FROMINSTANCETYPE="Source Definition" FROMFIELD="NET"
             TOINSTANCE="read" TOINSTANCETYPE="Source Qualifier" TOFIELD="NET"/>
  <CONNECTOR FROMINSTANCE="read" FROMINSTANCETYPE="Source Qualifier" FROMFIELD="NET"
             TOINSTANCE="tax" TOINSTANCETYPE="Expression" TOFIELD="NET"/>
  <CONNECTOR FROMINSTANCE="tax" FROMINSTANCETYPE="Expression" FROMFIELD="GROSS"
             TOINSTANCE="route" TOINSTANCETYPE="Router" TOFIELD="SUM"/>
  <CONNECTOR FROMINSTANCE="route" FROMINSTANCETYPE="Router" FROMFIELD="SUM1"
             TOINSTANCE="write" TOINSTANCETYPE="Target Definition" TOFIELD="TOTAL"/>
  <CONNECTOR FROMINSTANCE="keys" FROMINSTANCETYPE="Sequence" FROMFIELD="NEXTVAL"
             TOINSTANCE="write" TOINSTANCETYPE="Target Definition" TOFIELD="ID"/>
</MAPPING></FOLDER></REPOSITORY></POWERMART>"""

# The same dataflow after a migration that omitted the sequence generator.
DIALECT_B_XML = """<imx:IMX><mapping:Mapping name="m">
  <transformations>
    <AbstractTransformation name="read" xsi:type="source:SourceTx"><anonymousDso name="ORDERS">
      <ownedCapabilityTypes><ComplexType><features>
        <StructuralFeature imx:id="f1" name="NET"/>
      </features></ComplexType></ownedCapabilityTypes>
    </anonymousDso></AbstractTransformation>
    <AbstractTransformation name="tax" xsi:type="expression:ExpressionTx">
      <expressionInterface><ExpressionDataInterface><expressionFields>
        <ExpressionField imx:id="f2" name="NET"/><ExpressionField imx:id="f3" name="GROSS" expression="NET+%2A+1.2"/>
      </expressionFields></ExpressionDataInterface></expressionInterface>
    </AbstractTransformation>
    <AbstractTransformation name="route" xsi:type="router:RouterTx"><routerInterfaces>
      <RouterDataInterface name="INPUT">
        <routerFields><RouterField imx:id="f4" name="SUM" input="true"/></routerFields>
      </RouterDataInterface>
      <RouterDataInterface name="BIG">
        <routerFields><RouterField imx:id="f5" name="SUM" output="true"/></routerFields>
      </RouterDataInterface>
    </routerInterfaces></AbstractTransformation>
    <AbstractTransformation name="write" xsi:type="target:TargetTx" dso="file"/>
  </transformations>
  <instances>
    <Instance imx:id="T1" name="read"><fromOutlineLinks><OutlineLink toInstance="T2"/></fromOutlineLinks><ports>
      <TransformationFieldPort>
        <children><NestedPort imx:id="p1" toPorts="p2" structuralFeature="f1"/></children>
      </TransformationFieldPort>
    </ports></Instance>
    <Instance imx:id="T2" name="tax"><fromOutlineLinks><OutlineLink toInstance="T3"/></fromOutlineLinks><ports>
      <TransformationFieldPort imx:id="p2" fromPort="p1" transformationField="f2"/>
      <TransformationFieldPort imx:id="p3" toPorts="p4" transformationField="f3"/>
    </ports></Instance>
    <Instance imx:id="T3" name="route"><fromOutlineLinks><OutlineLink toInstance="T4"/></fromOutlineLinks><ports>
      <TransformationFieldPort imx:id="p4" fromPort="p3" transformationField="f4"/>
      <TransformationFieldPort imx:id="p5" toPorts="p6" transformationField="f5"/>
    </ports></Instance>
    <Instance imx:id="T4" name="write"><ports><TransformationFieldPort>
      <children><NestedPort imx:id="p6" fromPort="p5" structuralFeature="f6"/></children>
    </TransformationFieldPort></ports></Instance>
  </instances>
</mapping:Mapping>
<datasource:FlatByteDataSource name="sales"><defaultGenerator imx:id="file">
  <ownedCapabilityTypes><ComplexType><features>
    <StructuralFeature imx:id="f6" name="TOTAL"/>
  </features></ComplexType></ownedCapabilityTypes>
</defaultGenerator></datasource:FlatByteDataSource></imx:IMX>"""
